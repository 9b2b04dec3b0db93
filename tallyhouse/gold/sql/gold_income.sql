SELECT budget_name AS budget, payee_name AS payee, date, milliunits / 1000 AS amount, category_id,
       payee_id
FROM bookings
WHERE is_income
