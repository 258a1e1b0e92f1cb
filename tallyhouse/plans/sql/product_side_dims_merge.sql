SELECT 'product_dim' AS dimension, product_id AS member_key, product_category AS label, false AS inserted
FROM product_dim
UNION ALL
SELECT 'product_dim', product_id, product_category, true FROM master_products ANTI JOIN product_dim USING (product_id)
UNION ALL
SELECT 'store_dim', store_id::VARCHAR, store_name, false FROM store_dim
UNION ALL
SELECT 'store_dim', store_id::VARCHAR, store_name, true FROM master_stores ANTI JOIN store_dim USING (store_id)
UNION ALL
SELECT 'supplier_dim', supplier_id::VARCHAR, supplier_name, false FROM supplier_dim
UNION ALL
SELECT 'supplier_dim', supplier_id::VARCHAR, supplier_name, true
FROM master_suppliers ANTI JOIN supplier_dim USING (supplier_id)
