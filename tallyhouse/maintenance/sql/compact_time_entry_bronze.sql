SELECT id, activity, duration, note, min(_ingested_at) AS first_stamp,
       max(_ingested_at) AS last_stamp, count(*) AS dump_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _ingested_at)
              - row_number() OVER (PARTITION BY id, activity, duration, note ORDER BY _ingested_at)
                  AS stretch
    FROM (SELECT DISTINCT * FROM time_entries)
)
GROUP BY id, activity, duration, note, stretch
