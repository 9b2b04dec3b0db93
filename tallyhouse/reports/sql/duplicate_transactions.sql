SELECT budget_id, transaction_id, lag(transaction_id) OVER alike AS earlier_id, transaction_date,
       milliunits / 1000 AS amount,
       (transaction_date - lag(transaction_date) OVER alike)::INTEGER AS days_apart,
       (matched_transaction_id = earlier_id
        OR lag(matched_transaction_id) OVER alike = transaction_id) IS TRUE AS already_matched
FROM live_transactions
WHERE account_id IS NOT NULL AND payee_id IS NOT NULL AND transaction_date IS NOT NULL
  AND milliunits <> 0 AND transfer_account_id IS NULL
WINDOW alike AS (PARTITION BY budget_id, account_id, payee_id, milliunits
                 ORDER BY transaction_date, transaction_id)
QUALIFY days_apart <= 3
