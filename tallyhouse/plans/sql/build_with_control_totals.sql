-- What a refresh reports, given logs into which the captured responses have been landed.
SELECT node, status, row_count,
       CASE node
           WHEN 'silver_transactions' THEN (SELECT sum(milliunits) FROM current_transactions)
           WHEN 'gold_income' THEN (SELECT sum(milliunits) FROM bookings WHERE is_income)
           WHEN 'gold_expenses' THEN (SELECT -sum(milliunits) FROM bookings WHERE NOT is_income)
           WHEN 'gold_savings_balance'
               THEN (SELECT sum((amount * 1000)::HUGEINT) FROM gold_savings_balance)
           WHEN 'gold_net_worth' THEN (SELECT sum((balance * 1000)::HUGEINT) FROM gold_net_worth)
       END / 1000 AS amount_total
FROM warehouse_build
