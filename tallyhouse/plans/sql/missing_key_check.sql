WITH checked(source, column_name) AS (
    VALUES ('transaction_feed', 'order_date'), ('transaction_feed', 'customer_id'), ('transaction_feed', 'product_id'),
        ('customer_master', 'customer_id'),
        ('product_master', 'product_id'), ('product_master', 'store_id'), ('product_master', 'supplier_id')
),
fields(source, line_no, column_name, field) AS (
    SELECT 'transaction_feed', line_no,
        unnest(['order_date', 'customer_id', 'product_id']), unnest([order_date, customer_id, product_id])
    FROM transaction_feed
    UNION ALL
    SELECT 'customer_master', line_no, 'customer_id', customer_id FROM customer_master
    UNION ALL
    SELECT 'product_master', line_no,
        unnest(['product_id', 'store_id', 'supplier_id']), unnest([product_id, store_id, supplier_id])
    FROM product_master
)
SELECT source, column_name, count(line_no) AS total_rows,
    count(line_no) FILTER (field IS NULL) AS null_rows,
    count(line_no) FILTER (regexp_full_match(field, ' *')) AS blank_rows,
    min(line_no) FILTER (field IS NULL OR regexp_full_match(field, ' *')) AS first_line_no
FROM checked LEFT JOIN fields USING (source, column_name)
GROUP BY ALL
