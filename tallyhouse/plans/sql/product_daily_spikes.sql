WITH days AS (
    SELECT product_id, product_category, full_date, sum(total_sales_amount)::DECIMAL(20, 2) AS daily_sales
    FROM dated_facts
    JOIN product_dim USING (product_id)
    WHERE year = 2020
    GROUP BY ALL
),
-- Whole-number division keeps the rounding exact.
averaged AS (
    SELECT *,
        round(
            ((sum(daily_sales) OVER w * 10000000)::HUGEINT // count(daily_sales) OVER w)::DECIMAL(30, 0) * 0.0000001, 6
        )::DECIMAL(24, 6) AS daily_avg
    FROM days
    WINDOW w AS (PARTITION BY product_id)
)
SELECT *, if(daily_sales > 2 * daily_avg, 'Spike', 'Normal') AS spike_flag FROM averaged
