-- The rows, columns and null cells of every table that a build writes.
WITH counted(node, columns, row_count, filled_cells) AS (
    SELECT 'budget_plan', 14, count(*), sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM budget_plan)
    UNION ALL
    SELECT 'silver_budgets', 6, count(*), sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_budgets)
    UNION ALL
    SELECT 'silver_budget_accounts', 16, count(*), sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_budget_accounts)
    UNION ALL
    SELECT 'silver_category_groups', 7, count(*), sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_category_groups)
    UNION ALL
    SELECT 'silver_categories', 16, count(*), sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_categories)
    UNION ALL
    SELECT 'silver_payees', 6, count(*), sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_payees)
    UNION ALL
    SELECT 'silver_transactions', 23, count(*), sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_transactions)
    UNION ALL
    SELECT 'silver_budget_months', 10, count(*), sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_budget_months)
    UNION ALL
    SELECT 'silver_category_months', 15, count(*), sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_category_months)
    UNION ALL
    SELECT 'silver_budget_targets', 4, count(*), sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_budget_targets)
    UNION ALL
    SELECT 'silver_ledger_accounts', 14, count(*), sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_ledger_accounts)
    UNION ALL
    SELECT 'silver_ledger_customers', 14, count(*), sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_ledger_customers)
    UNION ALL
    SELECT 'silver_invoices', 15, count(*), sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_invoices)
    UNION ALL
    SELECT 'silver_payments', 12, count(*), sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_payments)
    UNION ALL
    SELECT 'silver_activities', 6, count(*), sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_activities)
    UNION ALL
    SELECT 'silver_time_entries', 9, count(*), sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_time_entries)
    UNION ALL
    SELECT 'silver_sensor_states', 9, count(*), sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_sensor_states)
    UNION ALL
    SELECT 'gold_income', 6, count(*), sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM gold_income)
    UNION ALL
    SELECT 'gold_expenses', 8, count(*), sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM gold_expenses)
    UNION ALL
    SELECT 'gold_net_worth', 6, count(*), sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM gold_net_worth)
    UNION ALL
    SELECT 'gold_savings_balance', 5, count(*), sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM gold_savings_balance)
    UNION ALL
    SELECT 'gold_budget', 7, count(*), sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM gold_budget)
    UNION ALL
    SELECT 'gold_plans', 4, count(*), sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM gold_plans)
    UNION ALL
    SELECT 'gold_categories', 2, count(*), sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM gold_categories)
    UNION ALL
    SELECT 'gold_category_groups', 2, count(*), sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM gold_category_groups)
    UNION ALL
    SELECT 'gold_payees', 2, count(*), sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM gold_payees)
    UNION ALL
    SELECT 'gold_dates', 15, count(*), sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM gold_dates)
)
SELECT node, row_count, columns::BIGINT AS column_count,
       (row_count * columns - coalesce(filled_cells, 0))::BIGINT AS null_cells
FROM counted
