WITH master_keys(dimension, member_key, row_count, versions, kept_line_no) AS (
    SELECT 'customer_dim', customer_id::VARCHAR, count(*),
        count(DISTINCT (gender, age, occupation, city_category, stay_in_current_city_years, marital_status)),
        min(line_no)
    FROM good_customers GROUP BY customer_id
    UNION ALL
    SELECT 'product_dim', product_id, count(*), count(DISTINCT [product_category]), max(line_no)
    FROM good_products GROUP BY product_id
    UNION ALL
    SELECT 'store_dim', store_id::VARCHAR, count(*), count(DISTINCT [store_name]), max(line_no)
    FROM good_products GROUP BY store_id
    UNION ALL
    SELECT 'supplier_dim', supplier_id::VARCHAR, count(*), count(DISTINCT [supplier_name]), max(line_no)
    FROM good_products GROUP BY supplier_id
)
SELECT * FROM master_keys WHERE row_count > 1
