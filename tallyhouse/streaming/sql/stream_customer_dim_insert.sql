SELECT customer_id, gender, age, occupation, city_category, stay_in_current_city_years, marital_status,
    line_no, arrived_at
FROM good_arrivals ANTI JOIN customer_dim USING (customer_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1
