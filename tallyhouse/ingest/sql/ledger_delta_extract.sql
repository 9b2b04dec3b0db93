WITH timed AS (
    SELECT *, try_cast(try_cast(payload AS JSON) ->> '$.MetaData.LastUpdatedTime' AS TIMESTAMPTZ)
                  ::TIMESTAMP AS updated_at
    FROM ledger_records
), marks AS (
    SELECT entity, max(updated_at) FILTER (_ingested_at < '20260601T000000Z') AS old_mark
    FROM timed GROUP BY entity
)
SELECT entity, id AS record_id, updated_at, old_mark,
       max(updated_at) OVER (PARTITION BY entity) AS next_mark
FROM (SELECT DISTINCT ON (entity, id) * FROM timed ORDER BY _ingested_at DESC, payload DESC)
JOIN marks USING (entity)
WHERE old_mark IS NULL OR updated_at > old_mark
