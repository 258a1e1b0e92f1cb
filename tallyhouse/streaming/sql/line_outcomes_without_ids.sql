WITH matched AS (
    SELECT l.*,
        CASE
            WHEN customer_id IN (SELECT customer_id FROM good_customers UNION SELECT customer_id FROM customer_dim)
                THEN arrived_at
            WHEN known_at IS NOT NULL THEN greatest(arrived_at, known_at)
        END AS matched_at
    FROM good_lines AS l LEFT JOIN late_customers USING (customer_id)
), judged AS (
    SELECT l.line_no, matched_at, p.store_id, p.supplier_id,
        try_cast(round(quantity * price::DECIMAL(28, 6), 2) AS DECIMAL(10, 2)) AS amount,
        CASE
            WHEN matched_at IS NULL THEN 'pending'
            WHEN price IS NULL THEN 'product'
            WHEN order_date IS NULL OR year(order_date) NOT BETWEEN 2015 AND 2026 THEN 'date'
            WHEN amount IS NULL THEN 'range'
            ELSE 'fact'
        END AS outcome
    FROM matched AS l
    LEFT JOIN good_product_rows AS p
        ON l.product_id = p.product_id AND coalesce(p.arrived_at, '-infinity') <= matched_at
    QUALIFY row_number() OVER (PARTITION BY l.line_no ORDER BY p.arrived_at DESC NULLS LAST, p.line_no DESC) = 1
)
SELECT line_no, outcome, matched_at, if(outcome = 'fact', store_id, NULL) AS store_id,
    if(outcome = 'fact', supplier_id, NULL) AS supplier_id, if(outcome = 'fact', amount, NULL) AS total_sales_amount
FROM judged
