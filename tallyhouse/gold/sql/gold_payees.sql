SELECT payee_id, payee_name FROM silver_payees
