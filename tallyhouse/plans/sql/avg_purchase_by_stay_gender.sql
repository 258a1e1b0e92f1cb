-- Whole-number division keeps the rounding exact.
SELECT stay_in_current_city_years, gender,
    round(
        ((sum(total_sales_amount) * 10000000)::HUGEINT // count(total_sales_amount))::DECIMAL(30, 0) * 0.0000001, 6
    )::DECIMAL(14, 6) AS avg_purchase
FROM sales_fact
JOIN customer_dim USING (customer_id)
GROUP BY ALL
