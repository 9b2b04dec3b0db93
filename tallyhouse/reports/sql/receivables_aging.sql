SELECT customer_id, display_name AS customer_name, count(*) AS open_invoices,
       sum(open)::DOUBLE AS total_open, sum(if(days <= 0, open, 0))::DOUBLE AS not_due,
       sum(if(days BETWEEN 1 AND 30, open, 0))::DOUBLE AS days_1_30,
       sum(if(days BETWEEN 31 AND 60, open, 0))::DOUBLE AS days_31_60,
       sum(if(days BETWEEN 61 AND 90, open, 0))::DOUBLE AS days_61_90,
       sum(if(days > 90, open, 0))::DOUBLE AS days_over_90,
       sum(if(days IS NULL, open, 0))::DOUBLE AS undated, min(due_date) AS oldest_due
FROM (SELECT *, DATE '2026-09-03' - due_date AS days FROM invoices_in_cents WHERE open > 0)
LEFT JOIN silver_ledger_customers USING (customer_id)
GROUP BY ALL
