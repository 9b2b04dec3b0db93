SELECT *, year(date)::INTEGER AS year, -coalesce(milliunits, 0) AS spend
FROM bookings
WHERE NOT is_income
