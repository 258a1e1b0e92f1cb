SELECT line_no, date_id, customer_id, product_id, store_id, supplier_id, order_id, quantity, unit_price,
    total_sales_amount
FROM appended_facts
