SELECT city_category, marital_status, month, sum(total_sales_amount)::DECIMAL(20, 2) AS total_purchase
FROM dated_facts
JOIN customer_dim USING (customer_id)
WHERE full_date >= DATE '2020-06-30'
GROUP BY ALL
