SELECT gender, age, occupation, city_category, grouping(gender, age, occupation, city_category)::INTEGER AS merged_mask,
    count(*) AS fact_rows, count(DISTINCT customer_id) AS buyers,
    sum(total_sales_amount)::DECIMAL(20, 2) AS total_purchase
FROM sales_fact
JOIN customer_dim USING (customer_id)
GROUP BY CUBE (gender, age, occupation, city_category)
HAVING count(*) > 0
