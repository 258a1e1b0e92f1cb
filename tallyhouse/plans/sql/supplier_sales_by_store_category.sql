SELECT store_id, supplier_name, product_category, sum(total_sales_amount)::DECIMAL(20, 2) AS total_sales
FROM sales_fact
JOIN store_dim USING (store_id)
JOIN supplier_dim USING (supplier_id)
JOIN product_dim USING (product_id)
GROUP BY ALL
