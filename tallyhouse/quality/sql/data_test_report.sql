WITH null_counts(node, nulls) AS (
    SELECT 'gold_income', to_json(n)
    FROM (SELECT count(*) - count(COLUMNS(['budget', 'date', 'amount', 'category_id']))
          FROM gold_income) AS n(budget, date, amount, category_id)
    UNION ALL
    SELECT 'gold_expenses', to_json(n)
    FROM (SELECT count(*) - count(COLUMNS(['budget', 'date', 'amount', 'category_id']))
          FROM gold_expenses) AS n(budget, date, amount, category_id)
    UNION ALL
    SELECT 'gold_net_worth', to_json(n)
    FROM (SELECT count(*) - count(COLUMNS(['account', 'budget', 'year_month', 'balance']))
          FROM gold_net_worth) AS n(account, budget, year_month, balance)
    UNION ALL
    SELECT 'gold_savings_balance', to_json(n)
    FROM (SELECT count(*) - count(COLUMNS(* EXCLUDE (account_name)))
          FROM gold_savings_balance) AS n(category_name, budget_month, amount, amount_delta)
    UNION ALL
    SELECT 'gold_budget', to_json(n)
    FROM (SELECT count(*) - count(COLUMNS(* EXCLUDE (budget, category_group, category)))
          FROM gold_budget) AS n(budget_month, budget_amount, budget_id, category_id)
    UNION ALL
    SELECT 'budget_plan', to_json(n)
    FROM (SELECT count(*) - count(budget_id), count(*) - count(category_id)
          FROM budget_plan) AS n(budget_id, category_id)
    UNION ALL
    SELECT 'gold_categories', json_object('category_id', count(*) - count(category_id))
    FROM gold_categories
    UNION ALL
    SELECT 'gold_category_groups',
           json_object('category_group_id', count(*) - count(category_group_id))
    FROM gold_category_groups
    UNION ALL
    SELECT 'gold_payees', json_object('payee_id', count(*) - count(payee_id)) FROM gold_payees
    UNION ALL
    SELECT 'gold_plans', json_object('plan_id', count(*) - count(plan_id)) FROM gold_plans
    UNION ALL
    SELECT 'gold_dates', json_object('date', count(*) - count(date)) FROM gold_dates
), results AS (
    SELECT node, 'not_null' AS test, key AS column_name, value::BIGINT AS failures
    FROM null_counts, json_each(nulls)
    UNION ALL
    SELECT 'gold_plans', 'unique', 'plan_id', count(plan_id)
    FROM (SELECT plan_id FROM gold_plans GROUP BY plan_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'gold_dates', 'unique', 'date', count(date)
    FROM (SELECT date FROM gold_dates GROUP BY date HAVING count(*) > 1)
)
SELECT *, failures = 0 AS passed FROM results
