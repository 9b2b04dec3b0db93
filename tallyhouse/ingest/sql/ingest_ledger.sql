WITH runs AS (
    SELECT DISTINCT unnest(['accounts', 'customers', 'invoices', 'payments']) AS entity,
           run_stamp, run_clean
    FROM judged_responses WHERE source = 'ledger'
), landed AS (
    SELECT request_key AS entity, run_stamp, run_clean, count(*) AS row_count,
           count(DISTINCT item ->> 'Id') AS distinct_ids,
           max(try_cast(item ->> '$.MetaData.LastUpdatedTime' AS TIMESTAMPTZ)::TIMESTAMP) AS newest
    FROM response_records WHERE source = 'ledger'
    GROUP BY ALL
)
SELECT entity, run_stamp, coalesce(row_count, 0) AS row_count,
       coalesce(distinct_ids, 0) AS distinct_ids, run_clean,
       greatest(
           (SELECT mark_at FROM load_stored_marks
            WHERE source = 'ledger' AND mark_key = runs.entity),
           (SELECT max(newest) FROM landed AS past
            WHERE past.entity = runs.entity AND past.run_clean AND past.run_stamp <= runs.run_stamp)
       ) AS saved_mark
FROM runs
LEFT JOIN landed USING (entity, run_stamp, run_clean)
