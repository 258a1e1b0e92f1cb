SELECT 'customer' AS key_kind, customer_id::VARCHAR AS key_value, count(*) AS line_count FROM good_lines GROUP BY ALL
UNION ALL
SELECT 'product', product_id, count(*) FROM good_lines WHERE product_id IS NOT NULL GROUP BY ALL
