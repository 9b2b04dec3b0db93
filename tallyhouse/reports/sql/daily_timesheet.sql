-- Walks through each day's starts and stops, counting the entries that are running in between.
WITH periods AS (
    SELECT folder_id, date_trunc('second', started_at) AS since,
           date_trunc('second', stopped_at) AS till,
           unnest(generate_series(started_at::DATE, stopped_at::DATE, INTERVAL 1 DAY)) AS midnight
    FROM worked_entries WHERE folder_id IS NOT NULL
), pieces AS (
    SELECT folder_id, midnight::DATE AS work_date, greatest(since, midnight) AS opens,
           least(till, midnight + INTERVAL 1 DAY) AS closes
    FROM periods WHERE closes > opens
), edges AS (
    SELECT folder_id, work_date, unnest([opens, closes]) AS moment, unnest([1, -1]) AS step
    FROM pieces
), stretches AS (
    SELECT *, sum(step) OVER in_order AS running,
           coalesce(date_diff('second', moment, lead(moment) OVER in_order), 0) AS seconds
    FROM edges WINDOW in_order AS (PARTITION BY folder_id, work_date ORDER BY moment)
)
SELECT folder_id, work_date, count(*) // 2 AS entry_count,
       sum(running * seconds)::BIGINT AS tracked_seconds,
       sum(if(running > 0, seconds, 0))::BIGINT AS worked_seconds,
       tracked_seconds - worked_seconds AS overlap_seconds
FROM stretches
GROUP BY folder_id, work_date
