SELECT store_id, store_name, 'Q' || quarter(order_date) AS quarter, count(*) AS fact_rows,
    sum(total_sales_amount)::DECIMAL(20, 2) AS total_sales
FROM feed_facts JOIN master_stores USING (store_id)
GROUP BY ALL
