SELECT leg.budget_id, leg.transaction_id, leg.transfer_transaction_id AS partner_id,
       CASE WHEN partner_id IS NULL OR partner_id = leg.transaction_id THEN 'unlinked'
            WHEN other.transaction_id IS NULL THEN 'partner_missing'
            WHEN other.deleted THEN 'partner_deleted'
            WHEN other.transfer_transaction_id IS DISTINCT FROM leg.transaction_id THEN 'not_mutual'
            WHEN other.account_id IS DISTINCT FROM leg.transfer_account_id THEN 'wrong_account'
            WHEN leg.milliunits + other.milliunits IS DISTINCT FROM 0 THEN 'amount_differs'
            ELSE 'ok' END AS verdict,
       CASE WHEN verdict NOT IN ('unlinked', 'partner_missing', 'partner_deleted')
            THEN (leg.milliunits + other.milliunits) / 1000 END AS imbalance
FROM live_transactions AS leg
LEFT JOIN current_transactions AS other
       ON other.budget_id = leg.budget_id AND other.transaction_id = leg.transfer_transaction_id
WHERE leg.transfer_account_id IS NOT NULL
