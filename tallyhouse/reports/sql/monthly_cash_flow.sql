WITH months AS (
    SELECT budget_id, month, coalesce(sum(milliunits) FILTER (is_income), 0) AS earned,
           -coalesce(sum(milliunits) FILTER (NOT is_income), 0) AS spent
    FROM bookings GROUP BY ALL
)
SELECT budget_id, month, earned / 1000 AS income, spent / 1000 AS spend,
       (earned - spent) / 1000 AS net,
       CASE WHEN earned > 0 THEN (earned - spent) / earned END AS savings_rate,
       (SELECT past.spent / 1000 FROM months AS past
        WHERE past.budget_id = months.budget_id AND past.month = months.month - INTERVAL 1 YEAR)
           AS spend_year_before
FROM months
