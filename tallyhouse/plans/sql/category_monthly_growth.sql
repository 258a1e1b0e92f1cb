WITH totals AS (
    SELECT product_category, month, sum(total_sales_amount)::DECIMAL(20, 2) AS total_sales
    FROM dated_facts
    JOIN product_dim USING (product_id)
    WHERE year = 2020
    GROUP BY ALL
),
cents AS (
    SELECT *, (total_sales * 100)::HUGEINT AS latest,
        lag((total_sales * 100)::HUGEINT) OVER (PARTITION BY product_category ORDER BY month) AS previous
    FROM totals
)
-- Whole-number division keeps the rounding exact.
SELECT product_category, month, total_sales,
    round(((latest - previous) * 100000 // nullif(previous, 0))::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(18, 2)
        AS mom_growth_percent
FROM cents
