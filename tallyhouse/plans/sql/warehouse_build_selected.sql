SELECT node AS model, level, status, row_count
FROM warehouse_build
JOIN (VALUES ('silver_budgets', 0), ('silver_budget_accounts', 0), ('silver_category_groups', 0),
             ('silver_payees', 0), ('silver_categories', 1), ('silver_transactions', 2),
             ('gold_net_worth', 3)) AS selected(node, level) USING (node)
