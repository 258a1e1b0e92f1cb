SELECT sales_id, order_id, full_date, year, quarter, day_type,
    customer_id, gender, age, occupation, city_category, stay_in_current_city_years, marital_status,
    product_id, product_category, store_id, store_name, supplier_id, supplier_name,
    quantity, unit_price, total_sales_amount
FROM dated_facts
JOIN customer_dim USING (customer_id)
JOIN product_dim USING (product_id)
JOIN store_dim USING (store_id)
JOIN supplier_dim USING (supplier_id)
