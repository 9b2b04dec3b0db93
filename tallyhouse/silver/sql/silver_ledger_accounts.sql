SELECT id AS account_id, doc ->> 'Name' AS account_name,
       doc ->> 'FullyQualifiedName' AS fully_qualified_name, doc ->> 'AccountType' AS account_type,
       doc ->> 'AccountSubType' AS account_sub_type, doc ->> 'Classification' AS classification,
       doc ->> 'AcctNum' AS account_number, doc ->> 'Description' AS description,
       try_cast(doc ->> 'Active' AS BOOLEAN) AS is_active,
       try_cast(doc ->> 'CurrentBalance' AS DOUBLE) AS current_balance,
       try_cast(doc ->> 'CurrentBalanceWithSubAccounts' AS DOUBLE)
           AS current_balance_with_sub_accounts,
       created_at, updated_at, ingested_at
FROM current_ledger
WHERE entity = 'accounts'
