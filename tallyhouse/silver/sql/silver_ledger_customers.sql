SELECT id AS customer_id, doc ->> 'DisplayName' AS display_name,
       doc ->> 'CompanyName' AS company_name, doc ->> 'GivenName' AS given_name,
       doc ->> 'FamilyName' AS family_name, try_cast(doc ->> 'Active' AS BOOLEAN) AS is_active,
       try_cast(doc ->> 'Balance' AS DOUBLE) AS balance,
       doc ->> '$.PrimaryEmailAddr.Address' AS email, doc ->> '$.BillAddr.City' AS billing_city,
       doc ->> '$.BillAddr.CountrySubDivisionCode' AS billing_state,
       doc ->> '$.BillAddr.PostalCode' AS billing_postal_code, created_at, updated_at, ingested_at
FROM current_ledger
WHERE entity = 'customers'
