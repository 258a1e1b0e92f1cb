SELECT product_id, product_category, price, store_id, store_name, supplier_id, supplier_name, line_no
FROM master_products
