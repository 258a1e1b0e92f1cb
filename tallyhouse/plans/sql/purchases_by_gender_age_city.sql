SELECT gender, age, city_category, sum(total_sales_amount)::DECIMAL(20, 2) AS total_purchase
FROM sales_fact
JOIN customer_dim USING (customer_id)
GROUP BY ALL
