WITH totals AS (
    SELECT store_id, quarter, sum(total_sales_amount)::DECIMAL(20, 2) AS total_sales
    FROM dated_facts
    JOIN store_dim USING (store_id)
    WHERE year = 2017
    GROUP BY ALL
),
cents AS (
    SELECT *, (total_sales * 100)::HUGEINT AS latest,
        lag((total_sales * 100)::HUGEINT) OVER (PARTITION BY store_id ORDER BY quarter) AS previous
    FROM totals
)
-- Whole-number division keeps the rounding exact.
SELECT store_id, quarter, total_sales,
    round(((latest - previous) * 100000 // nullif(previous, 0))::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(18, 2)
        AS growth_rate_percent
FROM cents
