SELECT transaction_id, budget_id, transaction_date, milliunits / 1000 AS amount, memo,
       cleared AS cleared_status, approved AS is_approved, flag_color, NULL::VARCHAR AS flag_name,
       account_id, account_name, payee_id, payee_name, category_id, category_name,
       booked.transfer_account_id, transfer_transaction_id, matched_transaction_id, import_id,
       import_payee_name, import_payee_name_original, deleted AS is_deleted, booked.ingested_at
FROM current_transactions AS booked
LEFT JOIN silver_budget_accounts USING (budget_id, account_id)
LEFT JOIN silver_payees USING (budget_id, payee_id)
LEFT JOIN silver_categories USING (budget_id, category_id)
