SELECT invoice_id, customer_id, open::DOUBLE AS reported_balance, rest::DOUBLE AS expected_balance,
       CASE WHEN rest < 0 THEN 'overpaid' WHEN open IS NULL THEN 'unreadable'
            WHEN open > rest THEN 'too_high' ELSE 'too_low' END AS finding
FROM (
    SELECT *, total - paid_amount::DECIMAL(28, 2) AS rest
    FROM invoice_settlement JOIN invoices_in_cents USING (invoice_id)
)
WHERE rest < 0 OR open IS DISTINCT FROM rest
