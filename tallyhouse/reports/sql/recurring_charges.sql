WITH days AS (
    SELECT DISTINCT budget_id, payee_id, -milliunits AS charge_milliunits, transaction_date AS day
    FROM live_transactions
    WHERE milliunits < 0 AND payee_id IS NOT NULL AND transfer_account_id IS NULL
      AND transaction_date <= DATE '2026-09-03'
), gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY budget_id, payee_id, charge_milliunits ORDER BY day)
                  AS gap
    FROM days
)
SELECT budget_id, payee_id, charge_milliunits, count(*) AS charge_days,
       count(*) FILTER (gap BETWEEN 26 AND 35) AS monthly_gaps, min(day) AS first_date,
       max(day) AS last_date, (max(day) + INTERVAL 1 MONTH)::DATE AS next_expected
FROM gaps
GROUP BY budget_id, payee_id, charge_milliunits
HAVING charge_days >= 4 AND 4 * monthly_gaps >= 3 * count(gap)
