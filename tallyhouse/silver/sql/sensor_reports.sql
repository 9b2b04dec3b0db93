SELECT DISTINCT ON (entity_id, instant) *
FROM current_sensor_rows
WHERE instant IS NOT NULL
ORDER BY state DESC NULLS LAST, attributes DESC NULLS LAST
