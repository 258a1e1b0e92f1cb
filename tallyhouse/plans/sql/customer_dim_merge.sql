SELECT *, false AS inserted FROM customer_dim
UNION ALL
SELECT customer_id, gender, age, occupation, city_category, stay_in_current_city_years, marital_status, true
FROM master_customers ANTI JOIN customer_dim USING (customer_id)
