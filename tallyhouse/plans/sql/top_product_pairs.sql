SELECT * FROM pair_counts ORDER BY pair_orders DESC, product_a, product_b LIMIT 5
