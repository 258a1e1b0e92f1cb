WITH bar AS (SELECT greatest(5, (count(DISTINCT order_id) + 4999) // 5000) AS orders FROM order_items),
twos AS (
    SELECT order_id, a.product_id AS product_1, b.product_id AS product_2,
        count(*) OVER (PARTITION BY a.product_id, b.product_id) AS order_count
    FROM order_items AS a JOIN order_items AS b USING (order_id)
    WHERE a.product_id < b.product_id
    QUALIFY order_count >= (SELECT orders FROM bar)
),
threes AS (
    SELECT order_id, product_1, product_2, product_id AS product_3,
        count(*) OVER (PARTITION BY product_1, product_2, product_id) AS holders
    FROM twos JOIN order_items USING (order_id)
    WHERE product_2 < product_id
    QUALIFY holders >= (SELECT orders FROM bar)
)
SELECT DISTINCT product_1, product_2, NULL::VARCHAR AS product_3, NULL::VARCHAR AS product_4, 2 AS set_size, order_count
FROM twos
UNION ALL
SELECT DISTINCT product_1, product_2, product_3, NULL, 3, holders FROM threes
UNION ALL
SELECT product_1, product_2, product_3, product_id, 4, count(*)
FROM threes JOIN order_items USING (order_id)
WHERE product_3 < product_id
GROUP BY product_1, product_2, product_3, product_id
HAVING count(*) >= (SELECT orders FROM bar)
