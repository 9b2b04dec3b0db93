-- The totals of an ingest that never stopped.
SELECT budget_id, count(*) AS transaction_count, count(*) FILTER (is_deleted) AS deleted_count,
       coalesce(sum(milliunits) FILTER (NOT is_deleted), 0) / 1000 AS live_amount,
       max(run_stamp) AS last_stamp
FROM (
    SELECT DISTINCT ON (budget_id, transaction_id) *
    FROM (
        SELECT * EXCLUDE (item) FROM pending_transactions
        UNION ALL
        SELECT _budget_id, id, _ingested_at, NULL, NULL, amount, deleted IS TRUE
        FROM budget_transactions
    )
    ORDER BY run_stamp DESC, response_id DESC NULLS LAST, place DESC
)
GROUP BY budget_id
