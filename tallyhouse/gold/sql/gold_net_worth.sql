WITH moves AS (
    SELECT account_name AS account, account_type, note AS account_note, budget_name AS budget,
           date_trunc('month', transaction_date)::DATE AS year_month,
           coalesce(sum(milliunits), 0) AS moved
    FROM live_transactions
    JOIN silver_budgets USING (budget_id)
    JOIN silver_budget_accounts USING (budget_id, account_id)
    WHERE is_closed IS NOT TRUE AND transaction_date IS NOT NULL
    GROUP BY ALL
), series_months AS (
    SELECT account, account_type, account_note, budget,
           unnest(generate_series(min(year_month), DATE '2026-09-01', INTERVAL 1 MONTH))::DATE
               AS year_month
    FROM moves
    GROUP BY account, account_type, account_note, budget
)
SELECT series_months.*,
       coalesce(sum(moved) OVER (PARTITION BY account, budget ORDER BY year_month), 0) / 1000
           AS balance
FROM series_months
LEFT JOIN moves USING (account, budget, year_month)
