WITH timed AS (
    SELECT entity_id, _ingested_at, try_cast(last_updated AS TIMESTAMPTZ)::TIMESTAMP AS instant
    FROM sensor_states
), marked AS (
    SELECT *, max(instant) FILTER (_ingested_at < '20260801T060000Z') OVER (PARTITION BY entity_id)
                  AS old_mark,
           greatest(old_mark, TIMESTAMP '2026-08-01') AS start_at,
           instant BETWEEN start_at AND TIMESTAMP '2026-08-31' AS is_due
    FROM timed
)
SELECT entity_id, old_mark, start_at, count(DISTINCT instant) FILTER (is_due) AS report_count,
       coalesce(max(instant) FILTER (is_due), start_at) AS next_mark
FROM marked
GROUP BY entity_id, old_mark, start_at
