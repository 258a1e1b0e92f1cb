SELECT customer_id, count(*) AS pending_lines, count(DISTINCT order_id) AS pending_orders,
    min(line_no) AS first_line_no, min(arrived_at) AS first_arrived_at,
    ((SELECT epoch_us(max(arrived_at)) FROM transaction_feed) - epoch_us(min(arrived_at))) // 1000000 AS waited_seconds
FROM good_lines ANTI JOIN good_customers USING (customer_id)
GROUP BY customer_id
