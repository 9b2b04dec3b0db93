WITH lines AS (
    SELECT id AS payment_id, try_cast(doc ->> 'TxnDate' AS DATE) AS paid_on,
           unnest(json_extract(doc, '$.Line[*]')) AS line
    FROM current_ledger WHERE entity = 'payments'
), paying AS (
    SELECT payment_id, paid_on,
           try_cast(try_cast(line ->> 'Amount' AS DOUBLE) AS DECIMAL(28, 2)) AS amount,
           [link ->> 'TxnId' FOR link IN json_extract(line, '$.LinkedTxn[*]')
            IF (link ->> 'TxnType') = 'Invoice'][1] AS invoice_id
    FROM lines WHERE amount > 0 AND paid_on IS NOT NULL
), progress AS (
    SELECT *, sum(amount) OVER (PARTITION BY invoice_id ORDER BY paid_on) AS so_far FROM paying
)
SELECT invoice_id, total::DOUBLE AS total_amount, coalesce(sum(amount), 0)::DOUBLE AS paid_amount,
       count(DISTINCT payment_id) AS payment_count,
       min(paid_on) FILTER (so_far >= total) AS settled_on,
       (settled_on - txn_date)::INTEGER AS days_to_settle,
       CASE WHEN settled_on IS NOT NULL THEN 'settled' WHEN paid_amount > 0 THEN 'partial'
            ELSE 'unpaid' END AS status
FROM invoices_in_cents
LEFT JOIN progress USING (invoice_id)
WHERE total > 0
GROUP BY invoice_id, total, txn_date
