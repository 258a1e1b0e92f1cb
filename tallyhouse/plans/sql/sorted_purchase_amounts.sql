SELECT stay_in_current_city_years, gender, list(total_sales_amount ORDER BY total_sales_amount) AS amounts
FROM sales_fact JOIN customer_dim USING (customer_id)
WHERE total_sales_amount IS NOT NULL
GROUP BY ALL
