SELECT 'sales_fact' AS table_name, count(*) AS row_count,
    coalesce(sum(total_sales_amount), 0)::DECIMAL(20, 2) AS total_amount
FROM feed_facts
UNION ALL SELECT 'customer_dim', count(*), NULL FROM master_customers
UNION ALL SELECT 'product_dim', count(*), NULL FROM master_products
UNION ALL SELECT 'store_dim', count(*), NULL FROM master_stores
UNION ALL SELECT 'supplier_dim', count(*), NULL FROM master_suppliers
UNION ALL SELECT 'time_dim', count(*), NULL FROM calendar
