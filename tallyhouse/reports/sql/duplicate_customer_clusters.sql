WITH RECURSIVE contacts AS (
    SELECT id, nullif(lower(trim(doc ->> '$.PrimaryEmailAddr.Address', ' ')), '') AS email,
           nullif(regexp_replace(doc ->> '$.PrimaryPhone.FreeFormNumber', '[^0-9]', '', 'g'), '')
               AS phone
    FROM current_ledger WHERE entity = 'customers'
), links AS (
    SELECT one.id, two.id AS other FROM contacts AS one JOIN contacts AS two USING (email)
    UNION
    SELECT one.id, two.id FROM contacts AS one JOIN contacts AS two USING (phone)
), reached AS (
    SELECT id AS customer_id, id FROM contacts
    UNION
    SELECT customer_id, other FROM reached JOIN links USING (id)
)
SELECT customer_id, min(id) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
