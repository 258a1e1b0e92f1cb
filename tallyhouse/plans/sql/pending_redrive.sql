SELECT line_no, customer_id, if(known_at IS NULL, 'pending', l.outcome) AS outcome,
    CASE WHEN known_at IS NOT NULL AND l.outcome = 'fact' THEN total_sales_amount END AS total_sales_amount
FROM priced_lines AS l LEFT JOIN late_customers USING (customer_id)
WHERE NOT in_master
