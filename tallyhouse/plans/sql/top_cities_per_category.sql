WITH totals AS (
    SELECT product_category, city_category, sum(total_sales_amount)::DECIMAL(20, 2) AS total_revenue
    FROM sales_fact
    JOIN customer_dim USING (customer_id)
    JOIN product_dim USING (product_id)
    GROUP BY ALL
)
SELECT * FROM totals
QUALIFY row_number() OVER (
    PARTITION BY product_category ORDER BY total_revenue DESC NULLS LAST, city_category NULLS FIRST
) <= 5
