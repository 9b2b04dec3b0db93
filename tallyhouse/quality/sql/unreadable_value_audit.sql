WITH landed(table_name, column_name, text, is_readable) AS (
    SELECT 'budget_transactions', 'date', date, try_cast(date AS DATE) IS NOT NULL
    FROM budget_transactions
    UNION ALL
    SELECT 'budget_accounts', 'last_reconciled_at', last_reconciled_at,
           try_cast(last_reconciled_at AS TIMESTAMPTZ) IS NOT NULL
    FROM budget_accounts
    UNION ALL SELECT 'ledger_records', 'payload', payload, json_valid(payload) FROM ledger_records
    UNION ALL SELECT 'time_entries', 'activity', activity, json_valid(activity) FROM time_entries
    UNION ALL SELECT 'time_entries', 'duration', duration, json_valid(duration) FROM time_entries
    UNION ALL SELECT 'time_entries', 'note', note, json_valid(note) FROM time_entries
    UNION ALL
    SELECT 'sensor_states', 'attributes', attributes, json_valid(attributes) FROM sensor_states
    UNION ALL
    SELECT 'sensor_states', 'state', state, try_cast(state AS DOUBLE) IS NOT NULL FROM sensor_states
    UNION ALL
    SELECT 'sensor_states', 'last_changed', last_changed,
           try_cast(last_changed AS TIMESTAMPTZ) IS NOT NULL
    FROM sensor_states
    UNION ALL
    SELECT 'sensor_states', 'last_updated', last_updated,
           try_cast(last_updated AS TIMESTAMPTZ) IS NOT NULL
    FROM sensor_states
), texts AS (
    SELECT *, text IS NOT NULL AND NOT is_readable AS is_lost, count(*) AS n
    FROM landed GROUP BY ALL
), fields AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES ('budget_transactions', ['date']),
                 ('budget_accounts', ['last_reconciled_at']),
                 ('ledger_records', ['payload']),
                 ('time_entries', ['activity', 'duration', 'note']),
                 ('sensor_states', ['attributes', 'state', 'last_changed', 'last_updated'])
         ) AS audited(table_name, names)
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (is_lost), 0)::BIGINT AS unreadable_count,
       first(text ORDER BY n DESC, text) FILTER (is_lost) AS commonest_unreadable
FROM fields
LEFT JOIN texts USING (table_name, column_name)
GROUP BY ALL
