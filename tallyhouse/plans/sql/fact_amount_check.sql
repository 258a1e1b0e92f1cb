SELECT sales_id, total_sales_amount,
    (quantity * unit_price::DECIMAL(21, 2))::DECIMAL(21, 2) AS expected_amount,
    (total_sales_amount - expected_amount)::DECIMAL(22, 2) AS difference,
    if(difference IS NULL, 'missing', 'mismatch') AS problem
FROM sales_fact
WHERE difference IS DISTINCT FROM 0
