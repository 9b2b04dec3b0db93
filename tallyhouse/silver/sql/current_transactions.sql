SELECT DISTINCT ON (budget_id, transaction_id) * FROM typed_transactions ORDER BY ingested_at DESC
