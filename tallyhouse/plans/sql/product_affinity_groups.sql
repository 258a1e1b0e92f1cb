WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS neighbour
    FROM pair_counts
    JOIN product_orders AS a ON a.product_id = product_a
    JOIN product_orders AS b ON b.product_id = product_b
    WHERE pair_orders >= 3 AND pair_orders * 10 >= greatest(a.orders, b.orders)
),
reached(product_id, origin) AS (
    SELECT DISTINCT product_id, product_id FROM sales_fact
    WHERE product_id NOT IN (SELECT product_id FROM links WHERE neighbour < product_id)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (product_id)
)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY product_id
