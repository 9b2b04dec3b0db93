SELECT *, CASE WHEN verdict = 'usable' THEN try_cast(body AS JSON) END AS doc,
       bool_and(verdict IN ('usable', 'throttled')) OVER (PARTITION BY source, run_stamp)
           AS run_clean
FROM (
    SELECT *, CASE WHEN status IS NULL THEN 'no_answer'
                   WHEN status = 429 THEN 'throttled'
                   WHEN status <> 200 THEN 'http_error'
                   WHEN json_valid(body) THEN 'usable'
                   ELSE 'malformed' END AS verdict
    FROM api_responses
)
