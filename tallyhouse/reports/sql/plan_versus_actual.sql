SELECT budget_id, category_id, month, plan / 1000 AS planned, coalesce(spent, 0) / 1000 AS actual,
       (coalesce(plan, 0) - coalesce(spent, 0)) / 1000 AS variance,
       sum(coalesce(plan, 0) - coalesce(spent, 0))
           OVER (PARTITION BY budget_id, category_id ORDER BY month) / 1000 AS ytd_variance,
       CASE WHEN plan IS NULL THEN 'unplanned' WHEN coalesce(spent, 0) > plan THEN 'over'
            ELSE 'within' END AS status
FROM planned_milliunits
FULL JOIN category_month_spend USING (budget_id, category_id, month)
WHERE year(month) = 2026
