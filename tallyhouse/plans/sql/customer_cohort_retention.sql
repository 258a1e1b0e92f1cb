WITH purchases AS (
    SELECT customer_id, total_sales_amount, date_trunc('month', full_date)::DATE AS bought_in,
        min(date_trunc('month', full_date)::DATE) OVER (PARTITION BY customer_id) AS cohort_month
    FROM dated_facts SEMI JOIN customer_dim USING (customer_id)
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers FROM purchases GROUP BY ALL
), months AS (
    SELECT cohort_month, cohort_customers, full_date AS bought_in
    FROM cohorts JOIN calendar ON day = 1 AND full_date BETWEEN cohort_month AND (SELECT max(bought_in) FROM purchases)
)
SELECT cohort_month, date_diff('month', cohort_month, bought_in)::INTEGER AS months_since, cohort_customers,
    count(DISTINCT customer_id) AS active_customers,
    ((20000 * active_customers + cohort_customers) // (2 * cohort_customers) * 0.01)::DECIMAL(5, 2)
        AS retention_percent,
    coalesce(sum(total_sales_amount), 0)::DECIMAL(20, 2) AS total_purchase
FROM months LEFT JOIN purchases USING (cohort_month, bought_in)
GROUP BY cohort_month, bought_in, cohort_customers
