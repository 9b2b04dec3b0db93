-- The true figures behind the estimated key counts.
WITH landed(table_name, stamp, record) AS (
    SELECT 'budget_transactions', _ingested_at, [_budget_id, id] FROM budget_transactions
    UNION ALL SELECT 'ledger_records', _ingested_at, [entity, id] FROM ledger_records
    UNION ALL SELECT 'time_entries', _ingested_at, [id] FROM time_entries
    UNION ALL SELECT 'sensor_states', _ingested_at, [entity_id, last_updated] FROM sensor_states
), dated AS (
    SELECT *, strptime(left(stamp, 6), '%Y%m')::DATE AS ingest_month FROM landed
)
SELECT table_name, ingest_month, count(*) AS row_count, count(DISTINCT record) AS keys_in_month,
       (SELECT count(DISTINCT record) FROM dated AS past
        WHERE past.table_name = dated.table_name AND past.ingest_month <= dated.ingest_month)
           AS keys_to_date
FROM dated
GROUP BY table_name, ingest_month
