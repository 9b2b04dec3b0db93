SELECT budget_name AS budget, category_group_name AS category_group, category_name AS category,
       budget_month, budget_amount, budget_id, category_id
FROM silver_budget_targets
LEFT JOIN silver_budgets USING (budget_id)
LEFT JOIN silver_categories USING (budget_id, category_id)
