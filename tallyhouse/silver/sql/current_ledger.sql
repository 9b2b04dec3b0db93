SELECT DISTINCT ON (entity, id) entity, id, try_cast(payload AS JSON) AS doc,
       strptime(_ingested_at, '%Y%m%dT%H%M%SZ') AS ingested_at,
       try_cast(doc ->> '$.MetaData.CreateTime' AS TIMESTAMP) AS created_at,
       try_cast(doc ->> '$.MetaData.LastUpdatedTime' AS TIMESTAMP) AS updated_at
FROM ledger_records
ORDER BY _ingested_at DESC, payload DESC
