WITH held AS (
    SELECT entity_id, number, instant,
           lead(instant) OVER (PARTITION BY entity_id ORDER BY instant) AS till
    FROM sensor_reports
), pieces AS (
    SELECT *, epoch_us(least(till, midnight + INTERVAL 1 DAY))
              - epoch_us(greatest(instant, midnight)) AS micros
    FROM (SELECT *, unnest(generate_series(instant::DATE, till::DATE, INTERVAL 1 DAY)) AS midnight
          FROM held WHERE isfinite(number))
)
SELECT entity_id, midnight::DATE AS day, sum(micros) / 1e6 AS covered_seconds,
       sum(number * micros) / sum(micros) AS mean_value, min(number) AS min_value,
       max(number) AS max_value
FROM pieces
WHERE micros > 0
GROUP BY ALL
