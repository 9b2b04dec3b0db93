SELECT id AS category_group_id, _budget_id AS budget_id, name AS category_group_name,
       hidden AS is_hidden, internal AS is_internal, deleted AS is_deleted,
       strptime(_ingested_at, '%Y%m%dT%H%M%SZ') AS ingested_at
FROM (SELECT DISTINCT ON (_budget_id, id) * FROM budget_groups ORDER BY _ingested_at DESC)
