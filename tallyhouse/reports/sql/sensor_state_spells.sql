WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY instant)
              - row_number() OVER (PARTITION BY entity_id, state ORDER BY instant) AS spell
    FROM sensor_reports WHERE regexp_extract(entity_id, '^[^.]*') <> 'sensor'
), collapsed AS (
    SELECT entity_id, min(instant) AS started_at, state, count(*) AS report_count
    FROM numbered GROUP BY entity_id, state, spell
)
SELECT entity_id, started_at, state,
       lead(started_at) OVER (PARTITION BY entity_id ORDER BY started_at) AS ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds, report_count
FROM collapsed
