SELECT line_no, date_id, customer_id, product_id, total_sales_amount,
    greatest(arrived_at, known_at) AS matched_at, coalesce(known_at > arrived_at, false) AS waited
FROM priced_lines LEFT JOIN late_customers USING (customer_id)
WHERE outcome = 'fact' AND (in_master OR known_at IS NOT NULL)
