SELECT category_name, budget_name AS account_name, month AS budget_month, balance AS amount,
       balance - ifnull(lag(balance) OVER same_names, 0) AS amount_delta
FROM silver_category_months
LEFT JOIN silver_budgets USING (budget_id)
WHERE CASE budget_name WHEN 'Joint Accounts' THEN category_name <> 'Inflow: Ready to Assign'
           ELSE category_name = 'Savings' END
WINDOW same_names AS (PARTITION BY budget_name, category_name
                      ORDER BY month, budget_id, category_id)
