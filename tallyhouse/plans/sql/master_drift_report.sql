WITH compared(dimension, member_key, column_name, stored_value, master_value) AS (
    SELECT 'customer_dim', customer_id::VARCHAR,
        unnest(['gender', 'age', 'occupation', 'city_category', 'stay_in_current_city_years', 'marital_status']),
        unnest([s.gender, s.age, s.occupation, s.city_category,
            s.stay_in_current_city_years::VARCHAR, s.marital_status::VARCHAR]),
        unnest([m.gender, m.age, m.occupation, m.city_category,
            m.stay_in_current_city_years::VARCHAR, m.marital_status::VARCHAR])
    FROM customer_dim AS s JOIN master_customers AS m USING (customer_id)
    UNION ALL
    SELECT 'product_dim', product_id, 'product_category', s.product_category, m.product_category
    FROM product_dim AS s JOIN master_products AS m USING (product_id)
    UNION ALL
    SELECT 'store_dim', store_id::VARCHAR, 'store_name', s.store_name, m.store_name
    FROM store_dim AS s JOIN master_stores AS m USING (store_id)
    UNION ALL
    SELECT 'supplier_dim', supplier_id::VARCHAR, 'supplier_name', s.supplier_name, m.supplier_name
    FROM supplier_dim AS s JOIN master_suppliers AS m USING (supplier_id)
)
SELECT * FROM compared WHERE stored_value IS DISTINCT FROM master_value
