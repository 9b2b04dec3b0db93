-- Every distinct landed version, with the amount still in milliunits.
SELECT DISTINCT * EXCLUDE (_budget_id, id, date, amount), _budget_id AS budget_id,
       id AS transaction_id, try_cast(date AS DATE) AS transaction_date, amount AS milliunits,
       strptime(_ingested_at, '%Y%m%dT%H%M%SZ') AS ingested_at
FROM budget_transactions
