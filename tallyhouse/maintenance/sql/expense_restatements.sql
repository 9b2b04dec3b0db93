WITH transactions_then AS (
    SELECT DISTINCT ON (budget_id, transaction_id) * FROM typed_transactions
    WHERE _ingested_at < '20260701T000000Z' ORDER BY _ingested_at DESC
), categories_then AS (
    SELECT DISTINCT ON (_budget_id, id) _budget_id AS budget_id, id AS category_id, name, hidden
    FROM budget_categories WHERE _ingested_at < '20260701T000000Z' ORDER BY _ingested_at DESC
), payees_then AS (
    SELECT _budget_id AS budget_id, id AS payee_id
    FROM budget_payees WHERE _ingested_at < '20260701T000000Z'
), budgets_then AS (
    SELECT id AS budget_id FROM budget_headers WHERE _ingested_at < '20260701T000000Z'
), both_views AS (
    SELECT budget_id, month, spend, true AS is_now FROM expenses
    UNION ALL
    SELECT budget_id, date_trunc('month', transaction_date)::DATE, -coalesce(milliunits, 0), false
    FROM transactions_then
    JOIN categories_then USING (budget_id, category_id)
    SEMI JOIN payees_then USING (budget_id, payee_id)
    SEMI JOIN budgets_then USING (budget_id)
    WHERE deleted IS NOT TRUE AND flag_color IS DISTINCT FROM 'blue'
      AND year(transaction_date) >= 2025 AND hidden IS NOT TRUE AND NOT contains(name, 'Inflow')
)
SELECT budget_id, month, count(*) FILTER (NOT is_now) AS count_then,
       count(*) FILTER (is_now) AS count_now, sum(if(is_now, 0, spend)) / 1000 AS spend_then,
       sum(if(is_now, spend, 0)) / 1000 AS spend_now,
       sum(if(is_now, spend, -spend)) / 1000 AS restated
FROM both_views
WHERE month < DATE '2026-07-01'
GROUP BY budget_id, month
HAVING count_then <> count_now OR restated <> 0
