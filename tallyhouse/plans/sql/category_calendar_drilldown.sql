SELECT product_category,
    CASE grouping(year, season, month) WHEN 0 THEN 'month' WHEN 1 THEN 'season' WHEN 3 THEN 'year' ELSE 'all' END
        AS drill_level,
    year, season, month, sum(total_sales_amount)::DECIMAL(20, 2) AS total_sales, sum(quantity)::BIGINT AS total_quantity
FROM dated_facts
JOIN product_dim USING (product_id)
GROUP BY product_category, ROLLUP (year, season, month)
