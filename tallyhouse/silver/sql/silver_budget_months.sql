SELECT try_cast(month AS DATE) AS month, _budget_id AS budget_id, note, income / 1000 AS income,
       budgeted / 1000 AS budgeted, activity / 1000 AS activity,
       to_be_budgeted / 1000 AS to_be_budgeted, age_of_money, deleted AS is_deleted,
       strptime(_ingested_at, '%Y%m%dT%H%M%SZ') AS ingested_at
FROM (SELECT DISTINCT ON (_budget_id, month) * FROM budget_months ORDER BY _ingested_at DESC)
