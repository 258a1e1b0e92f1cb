WITH states AS (
    SELECT * FROM customer_dim
    UNION ALL BY NAME
    SELECT * EXCLUDE (source, line_no, arrived_at), arrived_at AS valid_from FROM good_arrivals
    QUALIFY row_number() OVER (PARTITION BY customer_id, arrived_at ORDER BY line_no) = 1
), changes AS (
    SELECT *, (gender, age, occupation, city_category, stay_in_current_city_years, marital_status) AS state
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
), versions AS (
    SELECT *, (row_number() OVER w)::INTEGER AS version_no, lead(valid_from) OVER w AS valid_to
    FROM changes
    WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT v.customer_id, version_no, gender, age, occupation, city_category, stay_in_current_city_years, marital_status,
    valid_from, valid_to, count(sales_id) AS fact_rows,
    coalesce(sum(total_sales_amount), 0)::DECIMAL(20, 2) AS total_purchase
FROM versions AS v
LEFT JOIN dated_facts AS f ON v.customer_id = f.customer_id
    AND coalesce(epoch_us(valid_from), 0) <= epoch_us(full_date)
    AND coalesce(epoch_us(valid_to), 9e18::BIGINT) > epoch_us(full_date)
GROUP BY ALL
