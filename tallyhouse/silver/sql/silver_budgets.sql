SELECT id AS budget_id, name AS budget_name,
       try_cast(first_month AS DATE) AS first_month, try_cast(last_month AS DATE) AS last_month,
       try_cast(last_modified_on AS TIMESTAMPTZ)::TIMESTAMP AS last_modified_on,
       strptime(_ingested_at, '%Y%m%dT%H%M%SZ') AS ingested_at
FROM (SELECT DISTINCT ON (id) * FROM budget_headers ORDER BY _ingested_at DESC)
