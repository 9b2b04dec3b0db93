SELECT response_id, source, endpoint, run_stamp, verdict, run_clean,
       response_id > min(response_id) OVER same_answer AS is_repeat
FROM judged_responses
WHERE source <> 'store'
WINDOW same_answer AS (PARTITION BY source, endpoint, request_key, run_stamp, status, body)
