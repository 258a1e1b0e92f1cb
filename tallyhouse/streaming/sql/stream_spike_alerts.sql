WITH days AS (
    SELECT product_id, year, full_date, sum(total_sales_amount)::DECIMAL(20, 2) AS daily_sales
    FROM dated_facts
    JOIN product_dim USING (product_id)
    WHERE total_sales_amount IS NOT NULL
    GROUP BY ALL
),
-- Whole-number division keeps the rounding exact.
means AS (
    SELECT product_id, full_date, daily_sales, (count(*) OVER w)::INTEGER AS earlier_days,
        round(
            ((sum(daily_sales) OVER w * 10000000)::HUGEINT // nullif(count(*) OVER w, 0))::DECIMAL(30, 0) * 0.0000001, 6
        )::DECIMAL(24, 6) AS earlier_avg
    FROM days
    WINDOW w AS (PARTITION BY product_id, year ORDER BY full_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT * FROM means WHERE daily_sales > 2 * earlier_avg
