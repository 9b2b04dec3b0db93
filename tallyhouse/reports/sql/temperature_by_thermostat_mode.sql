WITH readings AS (
    SELECT regexp_extract(entity_id, '^sensor\.(.*)_temperature$', 1) AS home,
           instant AS measured_at, number AS temperature
    FROM sensor_reports
    WHERE regexp_full_match(entity_id, 'sensor\..*_temperature') AND isfinite(number)
)
SELECT DISTINCT ON (home, measured_at) readings.*, state AS mode, instant AS mode_reported_at,
       try_cast(described ->> 'temperature' AS DOUBLE) AS target
FROM readings
LEFT JOIN sensor_reports
       ON entity_id = 'climate.' || home || '_thermostat'
      AND instant BETWEEN measured_at - INTERVAL 24 HOUR AND measured_at
ORDER BY instant DESC
