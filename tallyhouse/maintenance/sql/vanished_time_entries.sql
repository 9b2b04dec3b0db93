SELECT id AS time_entry_id, first_seen, _ingested_at AS last_seen, min(stamp) AS missing_since,
       count(*) AS dumps_missed, worked_on ->> 'id' AS activity_id, started_at
FROM current_time_entries
JOIN (SELECT id, min(_ingested_at) AS first_seen FROM time_entries GROUP BY id) USING (id)
JOIN (SELECT DISTINCT _ingested_at AS stamp FROM time_entries) ON stamp > _ingested_at
GROUP BY ALL
