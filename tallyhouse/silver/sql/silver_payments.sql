SELECT id AS payment_id, doc ->> '$.CustomerRef.value' AS customer_id,
       doc ->> '$.CustomerRef.name' AS customer_name,
       try_cast(doc ->> 'TxnDate' AS DATE) AS txn_date,
       try_cast(doc ->> 'TotalAmt' AS DOUBLE) AS total_amount,
       try_cast(doc ->> 'UnappliedAmt' AS DOUBLE) AS unapplied_amount,
       doc ->> '$.PaymentMethodRef.name' AS payment_method,
       doc ->> '$.DepositToAccountRef.name' AS deposit_to_account,
       doc ->> 'PrivateNote' AS private_note, created_at, updated_at, ingested_at
FROM current_ledger
WHERE entity = 'payments'
