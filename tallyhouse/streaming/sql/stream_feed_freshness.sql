WITH delays AS (
    SELECT timezone('UTC', date_trunc('hour', arrived_utc)) AS hour_start,
        CASE WHEN year(order_date) BETWEEN 2015 AND 2026 THEN arrived_utc::DATE - order_date END AS delay
    FROM typed_lines
)
SELECT hour_start, count(*) AS lines_in, count(*) FILTER (delay IS NULL) AS undated_lines,
    count(*) FILTER (delay > 0) AS late_lines, count(*) FILTER (delay < 0) AS future_lines,
    max(delay)::INTEGER AS max_delay_days
FROM delays
GROUP BY hour_start
