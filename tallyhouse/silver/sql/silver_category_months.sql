WITH listed AS (
    SELECT _budget_id AS budget_id, month, _ingested_at, unnest(categories, max_depth := 2),
           generate_subscripts(categories, 1) AS place
    FROM budget_months
)
SELECT id AS category_id, budget_id, try_cast(month AS DATE) AS month, category_group_id,
       category_group_name, name AS category_name, hidden AS is_hidden, internal AS is_internal,
       budgeted / 1000 AS budgeted, activity / 1000 AS activity, balance / 1000 AS balance,
       goal_type, goal_target / 1000 AS goal_target, deleted AS is_deleted,
       strptime(_ingested_at, '%Y%m%dT%H%M%SZ') AS ingested_at
FROM (
    SELECT DISTINCT ON (budget_id, month, id) * FROM listed ORDER BY _ingested_at DESC, place DESC
)
LEFT JOIN silver_category_groups USING (budget_id, category_group_id)
