-- The transactions that either the income or the expense mart takes.
SELECT budget_id, budget_name, category_group_id, category_group_name, category_id, category_name,
       payee_id, payee_name, transaction_id, transaction_date AS date, milliunits,
       date_trunc('month', transaction_date)::DATE AS month,
       contains(category_name, 'Inflow') AS is_income
FROM live_transactions
JOIN silver_budgets USING (budget_id)
JOIN silver_categories USING (budget_id, category_id)
JOIN silver_payees USING (budget_id, payee_id)
WHERE year(transaction_date) >= 2025 AND flag_color IS DISTINCT FROM 'blue'
  AND category_name IS NOT NULL AND (is_income OR is_hidden IS NOT TRUE)
