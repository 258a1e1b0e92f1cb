SELECT min(line_no) AS first_line_no, max(line_no) AS last_line_no,
    order_id, order_date, customer_id, product_id, quantity,
    count(*) AS copies, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM transaction_feed
GROUP BY order_id, order_date, customer_id, product_id, quantity
HAVING count(*) > 1
