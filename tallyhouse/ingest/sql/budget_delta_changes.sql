WITH pending AS (
    SELECT DISTINCT ON (budget_id, transaction_id) *
    FROM pending_transactions
    WHERE budget_id IS NOT NULL AND transaction_id IS NOT NULL
    ORDER BY run_stamp DESC, response_id DESC, place DESC
), landed AS (
    SELECT DISTINCT ON (_budget_id, id) * FROM budget_transactions ORDER BY _ingested_at DESC
)
SELECT budget_id, transaction_id,
       CASE WHEN id IS NULL THEN 'insert'
            WHEN is_deleted AND deleted IS NOT TRUE THEN 'delete'
            WHEN deleted AND NOT is_deleted THEN 'restore'
            WHEN milliunits IS DISTINCT FROM amount
              OR (item ->> ['date', 'account_id', 'payee_id', 'category_id', 'cleared'])
                 IS DISTINCT FROM [date, account_id, payee_id, category_id, cleared] THEN 'update'
            ELSE 'unchanged' END AS change,
       amount / 1000 AS old_amount, milliunits / 1000 AS new_amount, run_stamp
FROM pending
LEFT JOIN landed ON _budget_id = budget_id AND id = transaction_id
