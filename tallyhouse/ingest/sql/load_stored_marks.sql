SELECT DISTINCT ON (request_key, mark_key) request_key AS source, member.key AS mark_key,
       CASE WHEN request_key = 'budget' AND member.type IN ('BIGINT', 'UBIGINT')
            THEN try_cast(member.value ->> '$' AS BIGINT) END AS cursor,
       CASE WHEN request_key <> 'budget'
            THEN try_cast(member.value ->> '$' AS TIMESTAMPTZ)::TIMESTAMP END AS mark_at,
       cursor IS NULL AND mark_at IS NULL AS full_load
FROM (
    SELECT * FROM judged_responses
    WHERE endpoint = 'marks' AND request_key IN ('budget', 'ledger', 'sensor')
      AND json_type(doc) = 'OBJECT'
), json_each(doc) AS member
ORDER BY response_id DESC, member.id DESC
