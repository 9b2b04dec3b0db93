WITH gaps AS (
    SELECT budget_id, month,
           (activity * 1000)::HUGEINT - (
               SELECT coalesce(sum(milliunits), 0) FROM live_transactions AS booked
               WHERE booked.budget_id = reported.budget_id
                 AND booked.category_id = reported.category_id
                 AND date_trunc('month', transaction_date) = month
           ) AS gap
    FROM silver_category_months AS reported
    WHERE category_id IS NOT NULL AND month IS NOT NULL AND activity IS NOT NULL
)
SELECT budget_id, month, count(*) AS category_count, count(*) FILTER (gap <> 0) AS differing_count,
       sum(gap) / 1000 AS net_gap, sum(abs(gap)) / 1000 AS gross_gap
FROM gaps
GROUP BY ALL
