SELECT budget_name AS budget, category_group_name AS category_group, category_name AS category,
       payee_name AS payee, date, -milliunits / 1000 AS amount, category_id, payee_id
FROM bookings
WHERE NOT is_income
