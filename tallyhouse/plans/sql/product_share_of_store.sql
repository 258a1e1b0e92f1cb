WITH totals AS (
    SELECT store_id, supplier_id, product_id, sum(total_sales_amount)::DECIMAL(20, 2) AS total_sales
    FROM sales_fact
    JOIN store_dim USING (store_id)
    JOIN supplier_dim USING (supplier_id)
    JOIN product_dim USING (product_id)
    GROUP BY ALL
),
cents AS (
    SELECT *, (total_sales * 100)::HUGEINT AS product,
        (sum(total_sales) OVER (PARTITION BY store_id, supplier_id) * 100)::HUGEINT AS supplier,
        nullif((sum(total_sales) OVER (PARTITION BY store_id) * 100)::HUGEINT, 0) AS store
    FROM totals
)
-- Whole-number division keeps the rounding exact.
SELECT store_id, supplier_id, product_id, total_sales,
    round((product * 10000000 // store)::DECIMAL(30, 0) * 0.00001, 4)::DECIMAL(20, 4) AS product_share_percent,
    round((supplier * 10000000 // store)::DECIMAL(30, 0) * 0.00001, 4)::DECIMAL(20, 4) AS supplier_share_percent
FROM cents
