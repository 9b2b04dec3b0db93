WITH stored AS (
    SELECT mark_key AS budget_id, cursor FROM load_stored_marks WHERE source = 'budget'
), fetches AS (
    SELECT DISTINCT ON (request_key) request_key AS budget_id, run_stamp,
           try_cast(doc ->> '$.data.server_knowledge' AS BIGINT) AS fetched
    FROM judged_responses
    WHERE source = 'budget' AND endpoint = 'budget_detail' AND run_clean
      AND request_key IS NOT NULL AND fetched IS NOT NULL
      AND json_type(doc, '$.data.server_knowledge') IN ('BIGINT', 'UBIGINT')
    ORDER BY run_stamp DESC, response_id DESC
)
SELECT budget_id, cursor AS old_cursor, if(cursor IS NULL, 'full', 'delta') AS first_fetch,
       coalesce(fetched, cursor) AS new_cursor, run_stamp AS advanced_in
FROM stored
FULL JOIN fetches USING (budget_id)
