-- The facts that models learn from. The year is null for a day outside the calendar.
SELECT sales_id, customer_id, product_id, product_category, year, total_sales_amount::DOUBLE AS amount
FROM sales_fact
JOIN customer_dim USING (customer_id)
JOIN product_dim USING (product_id)
LEFT JOIN calendar USING (date_id)
