SELECT invoice_id, customer_id, txn_date, due_date,
       try_cast(total_amount AS DECIMAL(28, 2)) AS total,
       try_cast(balance AS DECIMAL(28, 2)) AS open
FROM silver_invoices
