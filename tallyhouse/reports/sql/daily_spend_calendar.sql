WITH days AS (
    SELECT budget_id,
           unnest(generate_series(min(date), DATE '2026-09-03', INTERVAL 1 DAY))::DATE AS day
    FROM expenses GROUP BY budget_id
)
SELECT days.budget_id, day AS date, isodow(day) > 5 AS is_weekend,
       coalesce(sum(spend) FILTER (expenses.date = day), 0) / 1000 AS spend,
       coalesce(sum(spend) FILTER (month = date_trunc('month', day)), 0) / 1000 AS month_to_date,
       coalesce(sum(spend) FILTER (expenses.date > day - 30), 0) / 1000 AS trailing_30
FROM days
LEFT JOIN expenses
       ON expenses.budget_id = days.budget_id AND expenses.date BETWEEN day - 30 AND day
GROUP BY days.budget_id, day
