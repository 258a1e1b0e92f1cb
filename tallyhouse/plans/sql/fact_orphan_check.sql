WITH orphans(key_name, orphan_rows, orphan_keys, amount) AS (
    SELECT 'date_id', count(*), count(DISTINCT date_id), sum(total_sales_amount)
    FROM sales_fact ANTI JOIN calendar USING (date_id)
    UNION ALL
    SELECT 'customer_id', count(*), count(DISTINCT customer_id), sum(total_sales_amount)
    FROM sales_fact ANTI JOIN customer_dim USING (customer_id)
    UNION ALL
    SELECT 'product_id', count(*), count(DISTINCT product_id), sum(total_sales_amount)
    FROM sales_fact ANTI JOIN product_dim USING (product_id)
    UNION ALL
    SELECT 'store_id', count(*), count(DISTINCT store_id), sum(total_sales_amount)
    FROM sales_fact ANTI JOIN store_dim USING (store_id)
    UNION ALL
    SELECT 'supplier_id', count(*), count(DISTINCT supplier_id), sum(total_sales_amount)
    FROM sales_fact ANTI JOIN supplier_dim USING (supplier_id)
)
SELECT key_name, orphan_rows, orphan_keys, coalesce(amount, 0)::DECIMAL(20, 2) AS orphan_amount FROM orphans
