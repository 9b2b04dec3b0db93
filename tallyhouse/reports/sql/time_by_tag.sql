WITH entries AS (
    SELECT folder_id, date_trunc('week', started_at)::DATE AS week_start, minutes,
           list_distinct([nullif(lower(trim(label, ' ')), '')
                          FOR label IN json_extract_string(noted, '$.tags[*].label')]) AS tags,
           sum(minutes) OVER (PARTITION BY folder_id, week_start) AS week_minutes
    FROM worked_entries
)
SELECT folder_id, week_start, tag, count(*) AS entry_count, sum(minutes)::BIGINT AS minutes,
       sum(minutes) / nullif(max(week_minutes), 0) AS week_share
FROM (SELECT *, unnest(if(len(tags) > 0, tags, [NULL])) AS tag FROM entries)
GROUP BY ALL
