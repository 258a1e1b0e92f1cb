WITH fields AS (
    SELECT 'customer_master' AS source, line_no,
        unnest(['customer_id', 'marital_status', 'stay_in_current_city_years']) AS column_name,
        unnest([r.customer_id, r.marital_status, r.stay_in_current_city_years]) AS raw_value,
        unnest([t.customer_id IS NULL, t.marital_status IS NULL, t.stay_in_current_city_years IS NULL]) AS failed
    FROM customer_master AS r JOIN typed_customers AS t USING (line_no)
    WHERE t.source = 'customer_master'
    UNION ALL
    SELECT 'product_master' AS source, line_no,
        unnest(['price', 'store_id', 'supplier_id']) AS column_name,
        unnest([r.price, r.store_id, r.supplier_id]) AS raw_value,
        unnest([t.price IS NULL, t.store_id IS NULL, t.supplier_id IS NULL]) AS failed
    FROM product_master AS r JOIN typed_products AS t USING (line_no)
    UNION ALL
    SELECT 'transaction_feed' AS source, line_no,
        unnest(['order_id', 'customer_id', 'quantity', 'order_date']) AS column_name,
        unnest([r.order_id, r.customer_id, r.quantity, r.order_date]) AS raw_value,
        unnest([t.order_id IS NULL, t.customer_id IS NULL, t.quantity IS NULL, t.order_date IS NULL]) AS failed
    FROM transaction_feed AS r JOIN typed_lines AS t USING (line_no)
)
SELECT source, line_no, column_name, raw_value FROM fields WHERE failed
