WITH histories AS (
    SELECT own.budget_id, own.transaction_id, own.category_id, own.date, own.spend,
           list(earlier.spend::DOUBLE) AS spends
    FROM expenses own
    JOIN expenses earlier USING (budget_id, category_id)
    WHERE own.spend > 0 AND earlier.spend > 0
      AND date_diff('month', earlier.month, own.month) BETWEEN 1 AND 12
    GROUP BY ALL
), usual AS (
    SELECT *, list_median(spends) AS middle FROM histories
), spread AS (
    SELECT *, list_median([abs(one - middle) FOR one IN spends]) AS deviation FROM usual
)
SELECT budget_id, transaction_id, category_id, date, spend / 1000 AS spend,
       len(spends) AS history_count, middle / 1000 AS usual_spend,
       deviation / 1000 AS usual_deviation
FROM spread
WHERE len(spends) >= 10 AND spread.spend > greatest(2 * middle, middle + 5 * deviation)
