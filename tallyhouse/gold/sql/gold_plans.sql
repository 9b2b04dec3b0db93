SELECT budget_id AS plan_id, budget_name AS plan_name, first_month, last_month FROM silver_budgets
