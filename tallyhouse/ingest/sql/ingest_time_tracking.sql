SELECT endpoint AS entity, kind AS status, run_stamp, count(*) AS row_count,
       count(DISTINCT id) AS distinct_ids, count(DISTINCT id) FILTER (is_new) AS new_ids
FROM (
    SELECT *, item ->> 'id' AS id,
           run_stamp = min(run_stamp) OVER (PARTITION BY endpoint, item ->> 'id') AS is_new
    FROM response_records WHERE source = 'time'
)
GROUP BY ALL
