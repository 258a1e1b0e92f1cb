WITH items AS (SELECT DISTINCT order_id, product_id FROM good_lines WHERE product_id <> '')
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
FROM items AS a JOIN items AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id
HAVING count(*) >= 3
