WITH months AS (
    SELECT city_category, marital_status, year, month, sum(total_sales_amount)::DECIMAL(20, 2) AS month_purchase
    FROM dated_facts
    JOIN customer_dim USING (customer_id)
    GROUP BY ALL
)
SELECT *, (sum(month_purchase) OVER w)::DECIMAL(20, 2) AS trailing_purchase, (count(*) OVER w)::INTEGER AS active_months
FROM months
WINDOW w AS (
    PARTITION BY city_category, marital_status ORDER BY year * 12 + month RANGE BETWEEN 5 PRECEDING AND CURRENT ROW
)
