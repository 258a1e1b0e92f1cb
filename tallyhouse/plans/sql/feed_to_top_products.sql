WITH totals AS (
    SELECT product_id, product_category, month, day_type, sum(total_sales_amount)::DECIMAL(20, 2) AS total_revenue
    FROM feed_facts JOIN calendar USING (date_id)
    WHERE year = 2020
    GROUP BY ALL
)
SELECT * FROM totals
QUALIFY row_number() OVER (
    PARTITION BY month, day_type ORDER BY total_revenue DESC NULLS LAST, product_id NULLS FIRST
) <= 5
