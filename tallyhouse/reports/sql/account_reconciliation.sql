SELECT account._budget_id AS budget_id, account.id AS account_id,
       count(transaction_id) AS transaction_count, balance / 1000 AS reported_balance,
       coalesce(sum(milliunits), 0) / 1000 AS computed_balance,
       coalesce(sum(milliunits) FILTER (cleared IN ('cleared', 'reconciled')), 0) / 1000
           AS computed_cleared,
       (balance - coalesce(sum(milliunits), 0)) / 1000 AS difference,
       CASE WHEN difference IS NULL THEN 'unknown'
            WHEN difference = 0 THEN 'matched'
            WHEN bool_or(booked._ingested_at > account._ingested_at) THEN 'stale'
            ELSE 'mismatch' END AS status
FROM current_accounts AS account
LEFT JOIN live_transactions AS booked
       ON booked.budget_id = account._budget_id AND booked.account_id = account.id
GROUP BY account._budget_id, account.id, balance
