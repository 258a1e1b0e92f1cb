SELECT occupation, product_category, sum(total_sales_amount)::DECIMAL(20, 2) AS total_sales
FROM sales_fact
JOIN customer_dim USING (customer_id)
JOIN product_dim USING (product_id)
GROUP BY ALL
