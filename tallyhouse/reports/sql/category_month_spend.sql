SELECT budget_id, category_id, month, sum(spend) AS spent, count(*) AS expense_count
FROM expenses
GROUP BY ALL
