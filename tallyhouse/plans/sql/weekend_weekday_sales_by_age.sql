SELECT age, day_type, sum(total_sales_amount)::DECIMAL(20, 2) AS total_sales
FROM dated_facts
JOIN customer_dim USING (customer_id)
WHERE year = 2020
GROUP BY ALL
