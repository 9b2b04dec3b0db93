SELECT id AS account_id, _budget_id AS budget_id, name AS account_name, type AS account_type,
       on_budget AS is_on_budget, closed AS is_closed, note, balance / 1000 AS balance,
       cleared_balance / 1000 AS cleared_balance, uncleared_balance / 1000 AS uncleared_balance,
       transfer_payee_id, direct_import_linked AS is_direct_import_linked,
       direct_import_in_error AS has_direct_import_error,
       try_cast(last_reconciled_at AS TIMESTAMPTZ)::TIMESTAMP AS last_reconciled_at,
       deleted AS is_deleted, strptime(_ingested_at, '%Y%m%dT%H%M%SZ') AS ingested_at
FROM current_accounts
