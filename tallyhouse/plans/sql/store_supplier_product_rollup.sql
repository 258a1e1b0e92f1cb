SELECT store_id, supplier_name, product_id, product_category,
    (4 - bit_count(grouping(store_id, supplier_name, product_id, product_category)))::INTEGER AS rollup_level,
    sum(total_sales_amount)::DECIMAL(20, 2) AS total_revenue
FROM dated_facts
JOIN store_dim USING (store_id)
JOIN supplier_dim USING (supplier_id)
JOIN product_dim USING (product_id)
WHERE year = 2020
GROUP BY ROLLUP (store_id, supplier_name, product_id, product_category)
HAVING count(*) > 0
