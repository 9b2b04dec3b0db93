WITH readings AS (
    SELECT entity_id, instant, max(number) AS reading,
           lag(max(number)) OVER (PARTITION BY entity_id ORDER BY instant) AS earlier
    FROM current_sensor_rows
    WHERE (described ->> 'state_class') = 'total_increasing' AND instant IS NOT NULL
      AND isfinite(number) AND number >= 0
    GROUP BY entity_id, instant
)
SELECT entity_id, instant::DATE AS day,
       sum(CASE WHEN earlier IS NULL THEN 0 WHEN reading < earlier THEN reading
                ELSE reading - earlier END) AS consumption,
       count(*) AS reading_count, count(*) FILTER (reading < earlier) AS reset_count
FROM readings
GROUP BY ALL
