SELECT id AS invoice_id, doc ->> 'DocNumber' AS doc_number,
       doc ->> '$.CustomerRef.value' AS customer_id, doc ->> '$.CustomerRef.name' AS customer_name,
       try_cast(doc ->> 'TxnDate' AS DATE) AS txn_date,
       try_cast(doc ->> 'DueDate' AS DATE) AS due_date,
       try_cast(doc ->> 'TotalAmt' AS DOUBLE) AS total_amount,
       try_cast(doc ->> 'Balance' AS DOUBLE) AS balance, doc ->> 'EmailStatus' AS email_status,
       doc ->> 'PrintStatus' AS print_status, doc ->> '$.BillEmail.Address' AS bill_email,
       doc ->> 'PrivateNote' AS private_note, created_at, updated_at, ingested_at
FROM current_ledger
WHERE entity = 'invoices'
