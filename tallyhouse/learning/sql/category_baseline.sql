-- The transactions to categorise, each with the commonest earlier label of its payee name.
WITH labelled AS (
    SELECT budget_id, transaction_id, transaction_date < DATE '2026-06-01' AS is_past,
           lower(trim(category_name, ' ')) AS label, lower(trim(payee_name, ' ')) AS payee
    FROM silver_transactions
    WHERE is_deleted IS NOT TRUE AND transaction_date IS NOT NULL AND transfer_account_id IS NULL
), counts AS (
    SELECT payee, label, count(*) AS n
    FROM labelled WHERE is_past AND label IS NOT NULL GROUP BY ALL
), by_payee AS (
    SELECT payee, first(label ORDER BY n DESC, label) AS commonest FROM counts GROUP BY payee
)
SELECT budget_id, transaction_id, label AS actual_label,
       coalesce(commonest, (SELECT label FROM counts GROUP BY label ORDER BY sum(n) DESC, label
                            LIMIT 1)) AS baseline
FROM labelled
LEFT JOIN by_payee USING (payee)
WHERE NOT is_past
