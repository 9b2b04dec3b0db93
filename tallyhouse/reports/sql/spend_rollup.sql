SELECT year,
       CASE grouping(budget_id, category_group_id, category_id)
            WHEN 0 THEN 'category' WHEN 1 THEN 'group' WHEN 3 THEN 'budget' ELSE 'total' END
           AS level,
       budget_id, category_group_id, category_id, count(*) AS expense_count,
       sum(spend) / 1000 AS spend, count(DISTINCT (budget_id, payee_id)) AS payee_count
FROM expenses
GROUP BY year, ROLLUP (budget_id, category_group_id, category_id)
