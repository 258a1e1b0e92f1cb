SELECT line_no, date_id, customer_id, product_id, total_sales_amount FROM feed_facts
