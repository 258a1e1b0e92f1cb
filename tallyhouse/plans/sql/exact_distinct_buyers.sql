SELECT store_id, year, count(DISTINCT customer_id) AS buyers, count(DISTINCT order_id) AS order_count
FROM dated_facts JOIN store_dim USING (store_id)
GROUP BY ROLLUP (store_id, year)
