SELECT product_id, product_category,
    sum(if(month <= 6, total_sales_amount, 0))::DECIMAL(20, 2) AS revenue_h1,
    sum(if(month > 6, total_sales_amount, 0))::DECIMAL(20, 2) AS revenue_h2,
    sum(total_sales_amount)::DECIMAL(20, 2) AS revenue_year,
    sum(if(month <= 6, quantity, 0))::BIGINT AS quantity_h1,
    sum(if(month > 6, quantity, 0))::BIGINT AS quantity_h2,
    sum(quantity)::BIGINT AS quantity_year
FROM dated_facts
JOIN product_dim USING (product_id)
WHERE year = 2020
GROUP BY ALL
