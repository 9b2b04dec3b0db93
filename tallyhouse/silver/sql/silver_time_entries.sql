SELECT id AS time_entry_id, worked_on ->> 'id' AS activity_id,
       worked_on ->> 'name' AS activity_name, started_at, stopped_at, minutes AS duration_minutes,
       noted ->> 'text' AS note_text, nullif((noted -> 'tags')::VARCHAR, 'null') AS note_tags,
       strptime(_ingested_at, '%Y%m%dT%H%M%SZ') AS ingested_at
FROM current_time_entries
