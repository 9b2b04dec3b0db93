SELECT DISTINCT ON (entity_id, last_updated) *,
       try_cast(last_updated AS TIMESTAMPTZ)::TIMESTAMP AS instant,
       try_cast(state AS DOUBLE) AS number, try_cast(attributes AS JSON) AS described
FROM sensor_states
ORDER BY _ingested_at DESC, state DESC NULLS LAST, attributes DESC NULLS LAST,
         last_changed DESC NULLS LAST
