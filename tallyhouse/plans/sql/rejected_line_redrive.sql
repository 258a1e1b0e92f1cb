WITH latest AS (
    SELECT * FROM good_product_rows
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY arrived_at DESC NULLS LAST, line_no DESC) = 1
), retried AS (
    SELECT l.line_no, l.outcome AS first_reason, l.date_id, p.store_id, p.supplier_id,
        try_cast(round(quantity * price::DECIMAL(28, 6), 2) AS DECIMAL(10, 2)) AS amount,
        CASE
            WHEN price IS NULL THEN 'product'
            WHEN order_date IS NULL OR year(order_date) NOT BETWEEN 2015 AND 2027 THEN 'date'
            WHEN amount IS NULL THEN 'range'
            ELSE 'fact'
        END AS outcome
    FROM priced_lines AS l LEFT JOIN latest AS p USING (product_id)
    WHERE in_master AND l.outcome IN ('product', 'date')
)
SELECT line_no, first_reason, outcome, if(outcome = 'fact', date_id, NULL) AS date_id,
    if(outcome = 'fact', store_id, NULL) AS store_id, if(outcome = 'fact', supplier_id, NULL) AS supplier_id,
    if(outcome = 'fact', amount, NULL) AS total_sales_amount
FROM retried
