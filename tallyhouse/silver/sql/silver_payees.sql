SELECT id AS payee_id, _budget_id AS budget_id, name AS payee_name, transfer_account_id,
       deleted AS is_deleted, strptime(_ingested_at, '%Y%m%dT%H%M%SZ') AS ingested_at
FROM (SELECT DISTINCT ON (_budget_id, id) * FROM budget_payees ORDER BY _ingested_at DESC)
