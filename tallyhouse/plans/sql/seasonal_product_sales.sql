SELECT product_id, product_category, season, sum(total_sales_amount)::DECIMAL(20, 2) AS total_sales
FROM dated_facts
JOIN product_dim USING (product_id)
GROUP BY ALL
