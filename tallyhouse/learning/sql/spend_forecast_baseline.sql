-- The months to forecast, each with the mean of its budget's history.
WITH histories AS (
    SELECT budget_id, date_diff('month', min(month), DATE '2026-06-01')::INTEGER AS history_months,
           sum(spend) / 1000 / history_months AS baseline
    FROM expenses WHERE month < DATE '2026-06-01'
    GROUP BY budget_id HAVING history_months >= 6
), months AS (
    SELECT *, unnest([DATE '2026-06-01', DATE '2026-07-01', DATE '2026-08-01']) AS month
    FROM histories
)
SELECT budget_id, month, history_months, coalesce(sum(spend), 0) / 1000 AS actual, baseline
FROM months
LEFT JOIN expenses USING (budget_id, month)
GROUP BY ALL
