WITH rules(product_id, other_product_id, pair_orders) AS (
    SELECT product_a, product_b, pair_orders FROM pair_counts
    UNION ALL
    SELECT product_b, product_a, pair_orders FROM pair_counts
)
SELECT rules.*,
    pair_orders / (SELECT count(DISTINCT order_id) FROM order_items) AS support,
    pair_orders / own.orders AS confidence,
    confidence / (other.orders / (SELECT count(DISTINCT order_id) FROM order_items)) AS lift
FROM rules
JOIN product_orders AS own ON own.product_id = rules.product_id
JOIN product_orders AS other ON other.product_id = rules.other_product_id
WHERE pair_orders >= 3
