SELECT product_id, product_category FROM master_products
