SELECT entity_id, regexp_extract(entity_id, '^[^.]*') AS domain,
       described ->> 'friendly_name' AS friendly_name, state, number AS state_numeric,
       described::VARCHAR AS attributes,
       try_cast(last_changed AS TIMESTAMPTZ)::TIMESTAMP AS last_changed_at,
       instant AS last_updated_at, strptime(_ingested_at, '%Y%m%dT%H%M%SZ') AS ingested_at
FROM current_sensor_rows
