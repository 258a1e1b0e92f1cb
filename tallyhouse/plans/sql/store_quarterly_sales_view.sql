SELECT store_id, store_name, quarter, sum(total_sales_amount)::DECIMAL(20, 2) AS total_sales
FROM dated_facts
JOIN store_dim USING (store_id)
GROUP BY ALL
