SELECT DISTINCT ON (id) id, _ingested_at, try_cast(activity AS JSON) AS worked_on,
       try_cast(note AS JSON) AS noted,
       try_cast(try_cast(duration AS JSON) ->> 'startedAt' AS TIMESTAMP) AS started_at,
       try_cast(try_cast(duration AS JSON) ->> 'stoppedAt' AS TIMESTAMP) AS stopped_at,
       date_diff('minute', started_at, stopped_at) AS minutes
FROM time_entries
ORDER BY _ingested_at DESC
