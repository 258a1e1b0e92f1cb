WITH totals AS (
    SELECT product_category, occupation, sum(total_sales_amount)::DECIMAL(20, 2) AS total_sales
    FROM sales_fact
    JOIN customer_dim USING (customer_id)
    JOIN product_dim USING (product_id)
    GROUP BY ALL
)
SELECT * FROM totals
QUALIFY row_number() OVER (
    PARTITION BY product_category ORDER BY total_sales DESC NULLS LAST, occupation NULLS FIRST
) <= 5
