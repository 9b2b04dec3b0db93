WITH owners AS (
    SELECT lower(trim(display_name, ' ')) AS name, min(customer_id) AS customer_id,
           arg_min(display_name, customer_id) AS customer_name
    FROM silver_ledger_customers WHERE name <> '' GROUP BY name
), billed AS (
    SELECT customer_id, max(txn_date) AS last_invoiced FROM silver_invoices GROUP BY ALL
)
SELECT customer_id, customer_name, last_invoiced, count(*) AS entry_count,
       sum(minutes)::BIGINT AS minutes, min(started_at)::DATE AS oldest_work,
       (DATE '2026-09-03' - min(started_at)::DATE)::INTEGER AS days_waiting
FROM worked_entries
JOIN owners ON name = lower(trim(worked_on ->> 'name', ' '))
LEFT JOIN billed USING (customer_id)
WHERE _ingested_at = (SELECT max(_ingested_at) FROM time_entries)
  AND list_contains([lower(trim(label, ' '))
                     FOR label IN json_extract_string(noted, '$.tags[*].label')], 'billable')
  AND (last_invoiced IS NULL OR started_at::DATE > last_invoiced)
GROUP BY customer_id, customer_name, last_invoiced
