WITH views AS (
    SELECT 'now' AS known, * FROM current_transactions
    UNION ALL
    (SELECT DISTINCT ON (budget_id, transaction_id) 'before', * FROM typed_transactions
     WHERE _ingested_at < '20260825T000000Z' ORDER BY _ingested_at DESC)
), totals AS (
    SELECT known, budget_id, account_id, date_trunc('month', transaction_date)::DATE AS month,
           count(*) AS transaction_count, coalesce(sum(milliunits), 0) / 1000 AS activity
    FROM views
    WHERE deleted IS NOT TRUE AND transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (known), count(*) = 1 AS changed
FROM totals
GROUP BY ALL
HAVING bool_or(known = 'now')
