WITH fields(source, line_no, column_name, field, max_length) AS (
    SELECT 'customer_master', line_no, unnest(['gender', 'age', 'occupation', 'city_category']),
        unnest([gender, age, occupation, city_category]), unnest([10, 20, 50, 5])
    FROM customer_master
    UNION ALL
    SELECT 'product_master', line_no, unnest(['product_id', 'product_category', 'store_name', 'supplier_name']),
        unnest([product_id, product_category, store_name, supplier_name]), unnest([20, 50, 50, 50])
    FROM product_master
)
SELECT source, line_no, column_name, length(field)::INTEGER AS value_length, max_length
FROM fields
WHERE length(field) > max_length
