WITH postings AS (
    SELECT customer_id, date_trunc('month', txn_date)::DATE AS posted, debit, credit
    FROM (SELECT customer_id, txn_date, total AS debit, 0 AS credit FROM invoices_in_cents
          UNION ALL
          SELECT customer_id, txn_date, 0, try_cast(total_amount AS DECIMAL(28, 2))
          FROM silver_payments)
    WHERE customer_id IS NOT NULL AND debit + credit IS NOT NULL AND txn_date <= DATE '2026-09-30'
), months AS (
    SELECT customer_id,
           unnest(generate_series(min(posted), DATE '2026-09-01', INTERVAL 1 MONTH))::DATE AS month
    FROM postings GROUP BY customer_id
)
SELECT customer_id, month, sum(if(posted < month, debit - credit, 0))::DOUBLE AS opening_balance,
       sum(if(posted = month, debit, 0))::DOUBLE AS invoiced,
       sum(if(posted = month, credit, 0))::DOUBLE AS paid,
       sum(if(posted <= month, debit - credit, 0))::DOUBLE AS closing_balance
FROM months
JOIN postings USING (customer_id)
GROUP BY ALL
