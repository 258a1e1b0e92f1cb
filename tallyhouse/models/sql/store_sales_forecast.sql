WITH sold AS (
    SELECT store_id, (year - 2016) * 12 + month AS step, sum(total_sales_amount)::DOUBLE AS sales
    FROM dated_facts JOIN store_dim USING (store_id)
    WHERE year BETWEEN 2016 AND 2020
    GROUP BY ALL
),
steps AS (SELECT store_id, unnest(generate_series(1, 60)) AS step FROM (SELECT DISTINCT store_id FROM sold)),
months AS (
    SELECT store_id, ((step - 1) % 12 + 1)::INTEGER AS month, avg(step) AS mean_step,
        avg(coalesce(sales, 0)) AS mean_sales, regr_sxy(coalesce(sales, 0), step) AS sxy, regr_sxx(0, step) AS sxx
    FROM steps LEFT JOIN sold USING (store_id, step)
    GROUP BY ALL
),
fitted AS (
    SELECT *, sum(sxy) OVER w / sum(sxx) OVER w AS monthly_trend FROM months WINDOW w AS (PARTITION BY store_id)
)
SELECT store_id, month, mean_sales + monthly_trend * (60 + month - mean_step) AS forecast_sales, monthly_trend
FROM fitted
