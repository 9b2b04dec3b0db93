SELECT DISTINCT ON (_budget_id, id) * FROM budget_accounts ORDER BY _ingested_at DESC
