-- Each part comes from the day's formatted text, apart from any date function that Spark uses.
SELECT d::DATE AS date, strftime(d, '%Y')::BIGINT AS year, strftime(d, '%m')::BIGINT AS month,
       strftime(d, '%d')::BIGINT AS day, strftime(d, '%B') AS month_name,
       (month + 2) // 3 AS quarter, strftime(d, '%j')::BIGINT AS day_of_year,
       strftime(d, '%V')::BIGINT AS week_of_year, strftime(d, '%w')::BIGINT AS day_of_week_number,
       strftime(d, '%A') AS day_of_week_name, day_of_week_name LIKE 'S%' AS is_weekend,
       d = max(d) OVER same_month AS is_last_day_of_month,
       min(d::DATE) OVER same_month AS first_day_of_month,
       max(d::DATE) OVER same_month AS last_day_of_month, strftime(d, '%Y-%m') AS month_year
FROM generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS days(d)
WINDOW same_month AS (PARTITION BY strftime(d, '%Y-%m'))
