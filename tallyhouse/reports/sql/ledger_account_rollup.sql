WITH RECURSIVE chart AS (
    SELECT id, doc ->> '$.ParentRef.value' AS parent,
           coalesce(try_cast(try_cast(doc ->> 'CurrentBalance' AS DOUBLE) AS DECIMAL(28, 2)), 0)
               AS balance
    FROM current_ledger WHERE entity = 'accounts'
), rooted AS (
    SELECT id AS account_id, id AS root_id, 0 AS depth
    FROM chart WHERE parent IS NULL OR parent NOT IN (SELECT id FROM chart)
    UNION ALL
    SELECT id, root_id, depth + 1 FROM rooted JOIN chart ON parent = account_id
), below AS (
    SELECT id AS account_id, id AS member FROM chart
    UNION
    SELECT account_id, id FROM below JOIN chart ON parent = member
)
SELECT account_id, root_id, depth, count(*) AS subtree_size,
       sum(balance)::DOUBLE AS subtree_balance
FROM below
JOIN chart ON id = member
LEFT JOIN rooted USING (account_id)
GROUP BY ALL
