-- Least squares in two steps: the cosine and the value are each freed of the sine first.
WITH readings AS (
    SELECT entity_id, number AS y, 2 * pi() * epoch(instant::TIME) / 86400 AS x
    FROM sensor_reports
    WHERE ends_with(entity_id, '_temperature') AND isfinite(number)
    QUALIFY count(DISTINCT hour(instant)) OVER (PARTITION BY entity_id) >= 12
), freed AS (
    SELECT *, cos(x) - sin(x) * regr_slope(cos(x), sin(x)) OVER (PARTITION BY entity_id) AS rest
    FROM readings
), with_c AS (
    SELECT *, regr_slope(y, rest) OVER (PARTITION BY entity_id) AS c FROM freed
), fitted AS (
    SELECT *, regr_slope(y - c * cos(x), sin(x)) OVER (PARTITION BY entity_id) AS b,
           regr_intercept(y - c * cos(x), sin(x)) OVER (PARTITION BY entity_id) AS a,
           y - a - b * sin(x) - c * cos(x) AS residual
    FROM with_c
), scored AS (
    SELECT *, sqrt(avg(residual * residual) OVER (PARTITION BY entity_id)) AS spread FROM fitted
)
SELECT entity_id, count(*) AS reading_count, max(a) AS baseline,
       max(sqrt(b * b + c * c)) AS amplitude, max(spread) AS rmse,
       count(*) FILTER (abs(residual) > greatest(3 * spread, 0.001)) AS outlier_count
FROM scored
GROUP BY entity_id
