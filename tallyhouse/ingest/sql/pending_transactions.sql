SELECT request_key AS budget_id, item ->> 'id' AS transaction_id, run_stamp, response_id, place,
       try_cast(item ->> 'amount' AS BIGINT) AS milliunits,
       (item ->> 'deleted') IS NOT DISTINCT FROM 'true' AS is_deleted, item
FROM response_records
WHERE kind = 'transactions'
