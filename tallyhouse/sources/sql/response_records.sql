-- One row per element of each array of records in the usable responses.
SELECT source, endpoint, kind, request_key, run_stamp, run_clean, response_id,
       unnest(items) AS item, generate_subscripts(items, 1) AS place
FROM (
    SELECT *, json_extract(json_extract(doc, path), '$[*]') AS items
    FROM judged_responses
    JOIN (VALUES
        ('budget', 'budget_list', 'budgets', '$.data.budgets'),
        ('budget', 'budget_detail', 'accounts', '$.data.budget.accounts'),
        ('budget', 'budget_detail', 'payees', '$.data.budget.payees'),
        ('budget', 'budget_detail', 'transactions', '$.data.budget.transactions'),
        ('budget', 'budget_detail', 'category_groups', '$.data.budget.category_groups'),
        ('budget', 'budget_detail', 'categories', '$.data.budget.categories'),
        ('budget', 'budget_detail', 'months', '$.data.budget.months'),
        ('ledger', 'ledger_page', 'objects', '$'),
        ('time', 'activities', 'active', '$.activities'),
        ('time', 'activities', 'inactive', '$.inactiveActivities'),
        ('time', 'activities', 'archived', '$.archivedActivities'),
        ('time', 'time_entries', 'all', '$.timeEntries'),
        ('sensor', 'entity_list', 'labels', '$'),
        ('sensor', 'state_history', 'reports', '$[0]')
    ) AS arrays(source, endpoint, kind, path) USING (source, endpoint)
)
