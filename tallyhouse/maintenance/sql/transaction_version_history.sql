WITH landings AS (
    SELECT budget_id, transaction_id, ingested_at,
           struct_pack(transaction_date, amount := milliunits / 1000, account_id, payee_id,
                       category_id, is_deleted := deleted IS TRUE) AS tracked
    FROM typed_transactions
), changes AS (
    SELECT * FROM landings
    QUALIFY tracked IS DISTINCT FROM
            lag(tracked) OVER (PARTITION BY budget_id, transaction_id ORDER BY ingested_at)
)
SELECT budget_id, transaction_id, (row_number() OVER in_order)::INTEGER AS version, tracked.*,
       ingested_at AS valid_from, lead(ingested_at) OVER in_order AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY budget_id, transaction_id ORDER BY ingested_at)
