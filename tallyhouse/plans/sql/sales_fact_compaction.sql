SELECT year, count(*) AS fact_rows, sum(quantity)::BIGINT AS total_quantity,
    sum(total_sales_amount)::DECIMAL(20, 2) AS total_sales,
    min(sales_id) AS min_sales_id, max(sales_id) AS max_sales_id
FROM sales_fact LEFT JOIN calendar USING (date_id)
GROUP BY year
