WITH moves AS (
    SELECT budget_id, account_id, date_trunc('month', transaction_date)::DATE AS year_month,
           sum(milliunits) AS moved
    FROM live_transactions JOIN silver_budget_accounts USING (budget_id, account_id)
    WHERE is_closed IS NOT TRUE
    GROUP BY ALL
), months AS (
    SELECT budget_id, account_id,
           unnest(generate_series(min(year_month), DATE '2026-09-01', INTERVAL 1 MONTH))::DATE
               AS year_month
    FROM moves GROUP BY budget_id, account_id
), filled AS (
    SELECT months.*, coalesce(moved, 0) AS moved
    FROM months LEFT JOIN moves USING (budget_id, account_id, year_month)
)
SELECT budget_id, account_id, year_month, moved / 1000 AS activity,
       sum(moved) OVER (PARTITION BY budget_id, account_id ORDER BY year_month) / 1000 AS balance,
       sum(moved) OVER (PARTITION BY budget_id ORDER BY year_month) / 1000 AS budget_net_worth
FROM filled
