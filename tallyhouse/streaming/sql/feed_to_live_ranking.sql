WITH totals AS (
    SELECT year, month, day_type, product_id, sum(total_sales_amount)::DECIMAL(20, 2) AS total_revenue
    FROM feed_facts JOIN calendar USING (date_id)
    GROUP BY ALL
)
SELECT year, month, day_type, (row_number() OVER w)::INTEGER AS product_rank, product_id, total_revenue
FROM totals
WINDOW w AS (PARTITION BY year, month, day_type ORDER BY total_revenue DESC, product_id)
QUALIFY product_rank <= 5
