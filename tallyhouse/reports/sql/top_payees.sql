SELECT budget_id, year,
       (row_number() OVER (PARTITION BY budget_id, year ORDER BY spent DESC, payee_id))::INTEGER
           AS place,
       payee_id, payee_name AS payee, expense_count, spent / 1000 AS spend,
       spent / sum(spent) OVER (PARTITION BY budget_id, year) AS share
FROM (
    SELECT budget_id, year, payee_id, payee_name, count(*) AS expense_count, sum(spend) AS spent
    FROM expenses GROUP BY ALL HAVING spent > 0
)
QUALIFY place <= 5
