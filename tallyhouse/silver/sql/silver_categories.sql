SELECT id AS category_id, _budget_id AS budget_id, category_group_id,
       (SELECT category_group_name FROM silver_category_groups AS grp
        WHERE grp.budget_id = _budget_id AND grp.category_group_id = category.category_group_id)
           AS category_group_name,
       name AS category_name, hidden AS is_hidden, internal AS is_internal, note,
       budgeted / 1000 AS budgeted, activity / 1000 AS activity, balance / 1000 AS balance,
       goal_type, goal_target / 1000 AS goal_target,
       try_cast(goal_percentage_complete AS INTEGER) AS goal_percentage_complete,
       deleted AS is_deleted, strptime(_ingested_at, '%Y%m%dT%H%M%SZ') AS ingested_at
FROM (
    SELECT DISTINCT ON (_budget_id, id) * FROM budget_categories ORDER BY _ingested_at DESC
) AS category
