WITH current_rows AS (
    SELECT l.*, p.price, p.store_id, p.supplier_id, p.arrived_at AS price_since
    FROM good_lines AS l
    JOIN good_product_rows AS p ON l.product_id = p.product_id AND coalesce(p.arrived_at <= l.arrived_at, true)
    QUALIFY row_number() OVER (PARTITION BY l.line_no ORDER BY p.arrived_at DESC NULLS LAST, p.line_no DESC) = 1
)
SELECT line_no, strftime(order_date, '%Y%m%d')::INTEGER AS date_id, customer_id, product_id, store_id, supplier_id,
    order_id, quantity, round(price, 2)::DECIMAL(10, 2) AS unit_price,
    try_cast(round(quantity * price::DECIMAL(28, 6), 2) AS DECIMAL(10, 2)) AS total_sales_amount, price_since
FROM current_rows SEMI JOIN good_customers USING (customer_id)
WHERE year(order_date) BETWEEN 2015 AND 2026 AND total_sales_amount IS NOT NULL
