WITH
-- Raw rows with their typed fields, null where unreadable.
typed_customers AS (
    SELECT source, line_no, arrived_at, gender, age, occupation, city_category,
        CASE WHEN regexp_full_match(r.customer_id, ' *[+-]?[0-9]+ *')
            THEN try_cast(r.customer_id AS BIGINT) END AS customer_id,
        CASE WHEN regexp_full_match(replace(r.stay_in_current_city_years, '+', ''), ' *-?[0-9]+ *')
            THEN try_cast(replace(r.stay_in_current_city_years, '+', '') AS INTEGER) END AS stay_in_current_city_years,
        CASE WHEN regexp_full_match(r.marital_status, ' *[+-]?[0-9]+ *')
            THEN try_cast(r.marital_status AS INTEGER) END AS marital_status
    FROM (
        SELECT 'customer_master' AS source, * FROM customer_master
        UNION ALL BY NAME
        SELECT 'customer_arrivals' AS source, * FROM customer_arrivals
    ) AS r
),
typed_product_rows AS (
    SELECT line_no, arrived_at, product_id, product_category, store_name, supplier_name,
        CASE WHEN regexp_full_match(r.price, ' *[+-]?[0-9]{1,7}([.][0-9]{1,6})? *')
            THEN try_cast(r.price AS DECIMAL(13, 6)) END AS price,
        CASE WHEN regexp_full_match(r.store_id, ' *[+-]?[0-9]+ *')
            THEN try_cast(r.store_id AS BIGINT) END AS store_id,
        CASE WHEN regexp_full_match(r.supplier_id, ' *[+-]?[0-9]+ *')
            THEN try_cast(r.supplier_id AS BIGINT) END AS supplier_id
    FROM (SELECT * FROM product_master UNION ALL BY NAME SELECT * FROM product_arrivals) AS r
),
typed_products AS (SELECT * EXCLUDE (arrived_at) FROM typed_product_rows WHERE arrived_at IS NULL),
typed_lines AS (
    SELECT line_no, arrived_at, product_id,
        CASE WHEN regexp_full_match(r.order_id, ' *[+-]?[0-9]+ *')
            THEN try_cast(r.order_id AS BIGINT) END AS order_id,
        CASE WHEN regexp_full_match(r.customer_id, ' *[+-]?[0-9]+ *')
            THEN try_cast(r.customer_id AS BIGINT) END AS customer_id,
        CASE WHEN regexp_full_match(r.quantity, ' *[+-]?[0-9]+ *')
            THEN try_cast(r.quantity AS INTEGER) END AS quantity,
        CASE WHEN regexp_full_match(r.order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND r.order_date >= '0001'
            THEN try_cast(r.order_date AS DATE) END AS order_date,
        make_timestamp(epoch_us(arrived_at)) AS arrived_utc
    FROM transaction_feed AS r
),
-- Well-formed rows.
good_customer_rows AS (
    SELECT * FROM typed_customers
    WHERE customer_id IS NOT NULL AND stay_in_current_city_years IS NOT NULL AND marital_status IS NOT NULL
),
good_customers AS (SELECT * FROM good_customer_rows WHERE source = 'customer_master'),
good_arrivals AS (SELECT * FROM good_customer_rows WHERE source = 'customer_arrivals'),
good_product_rows AS (
    SELECT * FROM typed_product_rows
    WHERE product_id <> '' AND price IS NOT NULL AND store_id IS NOT NULL AND supplier_id IS NOT NULL
),
good_products AS (SELECT * EXCLUDE (arrived_at) FROM good_product_rows WHERE arrived_at IS NULL),
good_lines AS (
    SELECT * FROM typed_lines WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND quantity IS NOT NULL
),
-- The master row that stands for each key.
master_customers AS (
    SELECT * FROM good_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1
),
master_products AS (
    SELECT * FROM good_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC) = 1
),
master_stores AS (
    SELECT * FROM good_products QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY line_no DESC) = 1
),
master_suppliers AS (
    SELECT * FROM good_products QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY line_no DESC) = 1
),
late_customers AS (
    SELECT customer_id, min(arrived_at) AS known_at
    FROM good_arrivals ANTI JOIN good_customers USING (customer_id)
    GROUP BY customer_id
),
-- Well-formed lines with the outcome they have once their customer is known.
priced_lines AS (
    SELECT l.*, p.store_id, p.supplier_id, p.product_category,
        l.customer_id IN (SELECT customer_id FROM good_customers) AS in_master,
        strftime(order_date, '%Y%m%d')::INTEGER AS date_id,
        round(price, 2)::DECIMAL(10, 2) AS unit_price,
        try_cast(round(quantity * price::DECIMAL(28, 6), 2) AS DECIMAL(10, 2)) AS total_sales_amount,
        CASE
            WHEN price IS NULL THEN 'product'
            WHEN order_date IS NULL OR year(order_date) NOT BETWEEN 2015 AND 2026 THEN 'date'
            WHEN total_sales_amount IS NULL THEN 'range'
            ELSE 'fact'
        END AS outcome
    FROM good_lines AS l LEFT JOIN master_products AS p USING (product_id)
),
feed_facts AS (SELECT * FROM priced_lines WHERE in_master AND outcome = 'fact'),
appended_facts AS (
    SELECT * FROM priced_lines
    WHERE outcome = 'fact' AND (in_master OR customer_id IN (SELECT customer_id FROM customer_dim))
),
-- The stored star.
calendar AS (
    SELECT strftime(d, '%Y%m%d')::INTEGER AS date_id, d::DATE AS full_date, day(d)::INTEGER AS day,
        isodow(d) <= 5 AS is_weekday, month(d)::INTEGER AS month, monthname(d) AS month_name,
        'Q' || quarter(d) AS quarter, year(d)::INTEGER AS year,
        ['Winter', 'Spring', 'Summer', 'Fall'][quarter(d)] AS season,
        if(month(d) <= 6, 'H1', 'H2') AS half_year, if(isodow(d) <= 5, 'Weekday', 'Weekend') AS day_type
    FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) AS days(d)
),
dated_facts AS (SELECT * FROM sales_fact JOIN calendar USING (date_id)),
order_items AS (SELECT DISTINCT order_id, product_id FROM sales_fact WHERE order_id IS NOT NULL),
product_orders AS (SELECT product_id, count(*) AS orders FROM order_items GROUP BY product_id),
pair_counts AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
    FROM order_items AS a JOIN order_items AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
