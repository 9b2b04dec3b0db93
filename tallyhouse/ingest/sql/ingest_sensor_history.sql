WITH labelled AS (
    SELECT DISTINCT run_stamp, item ->> '$' AS entity_id
    FROM response_records WHERE kind = 'labels' AND entity_id IS NOT NULL
), last_clean AS (
    SELECT max(run_stamp) FROM judged_responses WHERE source = 'sensor' AND run_clean
), entities AS (
    SELECT entity_id, count(place) AS row_count, (FROM last_clean) AS last_run,
           bool_or(labelled.run_stamp = (FROM last_clean)) AS still_labelled,
           max(try_cast(item ->> 'last_updated' AS TIMESTAMPTZ)::TIMESTAMP) FILTER (run_clean)
               AS newest
    FROM labelled
    LEFT JOIN response_records AS report
           ON kind = 'reports' AND report.run_stamp = labelled.run_stamp AND request_key = entity_id
    GROUP BY entity_id
)
SELECT entity_id, row_count,
       CASE WHEN last_run IS NULL THEN mark_at
            WHEN still_labelled
            THEN greatest(mark_at, newest, strptime(last_run, '%Y%m%dT%H%M%SZ') - INTERVAL 30 DAY)
       END AS saved_mark
FROM entities
LEFT JOIN load_stored_marks ON source = 'sensor' AND mark_key = entity_id
