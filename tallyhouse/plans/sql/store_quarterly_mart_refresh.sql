WITH sales(store_id, quarter, previous, added) AS (
    SELECT store_id, quarter, coalesce(total_sales_amount, 0), 0 FROM dated_facts JOIN store_dim USING (store_id)
    UNION ALL
    SELECT store_id, 'Q' || quarter(order_date), 0, total_sales_amount FROM appended_facts
)
SELECT store_id, quarter, sum(previous)::DECIMAL(20, 2) AS previous_sales, sum(added)::DECIMAL(20, 2) AS added_sales,
    sum(previous + added)::DECIMAL(20, 2) AS total_sales
FROM sales
GROUP BY ALL
