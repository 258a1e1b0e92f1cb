WITH totals AS (
    SELECT store_id, supplier_name, month, sum(total_sales_amount)::DECIMAL(20, 2) AS total_sales
    FROM dated_facts
    JOIN store_dim USING (store_id)
    JOIN supplier_dim USING (supplier_id)
    WHERE year = 2020
    GROUP BY ALL
),
cents AS (
    SELECT *, (total_sales * 100)::HUGEINT AS latest,
        lag((total_sales * 100)::HUGEINT) OVER (PARTITION BY store_id, supplier_name ORDER BY month) AS previous
    FROM totals
)
-- Whole-number division keeps the rounding exact.
SELECT store_id, supplier_name, month, total_sales,
    round(((latest - previous) * 100000 // nullif(previous, 0))::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(18, 2)
        AS revenue_volatility_percent
FROM cents
