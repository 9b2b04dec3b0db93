-- Steps through the year one month at a time, from an empty envelope in the December before.
WITH RECURSIVE envelopes AS (
    SELECT DISTINCT budget_id, category_id, DATE '2025-12-01' AS month, 0::HUGEINT AS put_in,
           0::HUGEINT AS taken_out, 0::HUGEINT AS brought, 0::HUGEINT AS remainder
    FROM budget_plan WHERE budget_id IS NOT NULL AND category_id IS NOT NULL
    UNION ALL
    SELECT budget_id, category_id, month, coalesce(plan, 0), coalesce(spent, 0), carried,
           carried + coalesce(plan, 0) - coalesce(spent, 0)
    FROM (SELECT budget_id, category_id, (month + INTERVAL 1 MONTH)::DATE AS month,
                 greatest(remainder, 0) AS carried
          FROM envelopes WHERE month < DATE '2026-12-01')
    LEFT JOIN planned_milliunits USING (budget_id, category_id, month)
    LEFT JOIN category_month_spend USING (budget_id, category_id, month)
)
SELECT budget_id, category_id, month, put_in / 1000 AS planned, taken_out / 1000 AS spend,
       brought / 1000 AS carried_in, greatest(remainder, 0) / 1000 AS carried_out,
       greatest(-remainder, 0) / 1000 AS shortfall
FROM envelopes
WHERE year(month) = 2026
