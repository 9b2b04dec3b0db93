WITH checked(budget_id, milliunits, reference, id, is_known, is_gone) AS (
    SELECT budget_id, milliunits, 'budget', budget_id, record.ingested_at IS NOT NULL, false
    FROM live_transactions LEFT JOIN silver_budgets AS record USING (budget_id)
    UNION ALL
    SELECT budget_id, milliunits, 'account', account_id, record.ingested_at IS NOT NULL, is_deleted
    FROM live_transactions LEFT JOIN silver_budget_accounts AS record USING (budget_id, account_id)
    UNION ALL
    SELECT budget_id, milliunits, 'payee', payee_id, record.ingested_at IS NOT NULL, is_deleted
    FROM live_transactions LEFT JOIN silver_payees AS record USING (budget_id, payee_id)
    UNION ALL
    SELECT budget_id, milliunits, 'category', category_id, record.ingested_at IS NOT NULL,
           is_deleted
    FROM live_transactions LEFT JOIN silver_categories AS record USING (budget_id, category_id)
)
SELECT budget_id, reference,
       CASE WHEN id IS NULL THEN 'missing' WHEN NOT is_known THEN 'unknown'
            WHEN is_gone THEN 'deleted' END AS problem,
       count(*) AS transaction_count, coalesce(sum(abs(milliunits)), 0) / 1000 AS gross_amount
FROM checked
WHERE problem IS NOT NULL
GROUP BY ALL
