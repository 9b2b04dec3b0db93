WITH logs(table_name, stamps) AS (
    SELECT 'budget_headers', list(_ingested_at) FROM budget_headers
    UNION ALL SELECT 'budget_accounts', list(_ingested_at) FROM budget_accounts
    UNION ALL SELECT 'budget_groups', list(_ingested_at) FROM budget_groups
    UNION ALL SELECT 'budget_categories', list(_ingested_at) FROM budget_categories
    UNION ALL SELECT 'budget_payees', list(_ingested_at) FROM budget_payees
    UNION ALL SELECT 'budget_transactions', list(_ingested_at) FROM budget_transactions
    UNION ALL SELECT 'budget_months', list(_ingested_at) FROM budget_months
    UNION ALL SELECT 'ledger_records', list(_ingested_at) FROM ledger_records
    UNION ALL SELECT 'time_entries', list(_ingested_at) FROM time_entries
    UNION ALL SELECT 'sensor_states', list(_ingested_at) FROM sensor_states
), runs AS (
    SELECT table_name, landed_at, count(*) AS n,
           lag(landed_at) OVER (PARTITION BY table_name ORDER BY landed_at) AS run_before
    FROM (SELECT table_name, strptime(unnest(stamps), '%Y%m%dT%H%M%SZ') AS landed_at FROM logs)
    GROUP BY table_name, landed_at
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(landed_at) AS run_count,
       min(landed_at) AS first_ingested_at, max(landed_at) AS last_ingested_at,
       coalesce(arg_max(n, landed_at), 0) AS last_run_rows,
       max(date_diff('second', run_before, landed_at)) AS longest_gap_seconds,
       date_diff('second', max(landed_at), TIMESTAMP '2026-09-01') AS age_seconds
FROM (SELECT table_name FROM logs)
LEFT JOIN runs USING (table_name)
GROUP BY table_name
