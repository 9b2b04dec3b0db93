-- The invoices to score, each with the share of its customer's earlier ones that were late.
WITH outcomes AS (
    SELECT invoice_id, customer_id, txn_date, due_date,
           (settled_on <= due_date) IS NOT TRUE AS was_late
    FROM invoice_settlement JOIN invoices_in_cents USING (invoice_id)
    WHERE txn_date IS NOT NULL AND due_date IS NOT NULL
), past AS (
    SELECT customer_id, was_late::INTEGER AS late FROM outcomes WHERE due_date < DATE '2026-03-01'
)
SELECT invoice_id, customer_id, was_late, coalesce(share, (SELECT avg(late) FROM past)) AS baseline
FROM outcomes
LEFT JOIN (SELECT customer_id, avg(late) AS share FROM past GROUP BY ALL) USING (customer_id)
WHERE least(txn_date, due_date) >= DATE '2026-03-01'
  AND greatest(txn_date, due_date) <= DATE '2026-08-31'
