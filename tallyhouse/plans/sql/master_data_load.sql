WITH counts(dimension, rows_read, well_formed, rows_loaded) AS (
    SELECT 'customer_dim', (SELECT count(*) FROM customer_master), count(*), count(DISTINCT customer_id)
    FROM good_customers
    UNION ALL
    SELECT 'product_dim', (SELECT count(*) FROM product_master), count(*), count(DISTINCT product_id)
    FROM good_products
    UNION ALL
    SELECT 'store_dim', (SELECT count(*) FROM product_master), count(*), count(DISTINCT store_id)
    FROM good_products
    UNION ALL
    SELECT 'supplier_dim', (SELECT count(*) FROM product_master), count(*), count(DISTINCT supplier_id)
    FROM good_products
)
SELECT dimension, rows_read, rows_read - well_formed AS rows_rejected, rows_loaded,
    well_formed - rows_loaded AS rows_superseded
FROM counts
