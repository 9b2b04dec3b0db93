WITH held AS (
    SELECT entity_id, instant, coalesce(state, '') IN ('unavailable', 'unknown', '') AS is_out,
           epoch_us(lead(instant) OVER (PARTITION BY entity_id ORDER BY instant))
               - epoch_us(instant) AS micros
    FROM sensor_reports
)
SELECT entity_id, count(*) AS report_count, max(instant) AS last_report_at,
       max(micros) / 1e6 AS longest_gap_seconds,
       coalesce(sum(micros) FILTER (is_out), 0) / 1e6 AS outage_seconds,
       coalesce(sum(micros - 86400000000) FILTER (NOT is_out AND micros > 86400000000), 0) / 1e6
           AS silent_seconds,
       1 - (outage_seconds + silent_seconds) / (sum(micros) / 1e6) AS availability
FROM held
GROUP BY entity_id
