SELECT budget_id, category_id, month, sum(cell) * 1000 AS plan
FROM plan_cells
WHERE budget_id IS NOT NULL AND category_id IS NOT NULL
GROUP BY ALL
