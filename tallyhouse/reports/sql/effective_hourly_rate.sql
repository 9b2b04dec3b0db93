WITH owners AS (
    SELECT lower(trim(display_name, ' ')) AS name, min(customer_id) AS customer_id
    FROM silver_ledger_customers WHERE name <> '' GROUP BY name
), worked AS (
    SELECT customer_id, date_trunc('quarter', started_at)::DATE AS quarter_start,
           sum(minutes)::BIGINT AS minutes
    FROM worked_entries JOIN owners ON name = lower(trim(worked_on ->> 'name', ' '))
    GROUP BY ALL
), billed AS (
    SELECT customer_id, date_trunc('quarter', txn_date)::DATE AS quarter_start, sum(total) AS total
    FROM invoices_in_cents GROUP BY ALL
)
SELECT worked.*, coalesce(total, 0)::DOUBLE AS invoiced,
       (coalesce(total, 0) * 60)::DOUBLE / nullif(minutes, 0) AS hourly_rate
FROM worked
LEFT JOIN billed USING (customer_id, quarter_start)
