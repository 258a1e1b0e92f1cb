WITH waits AS (
    SELECT line_no, customer_id,
        if(in_master OR known_at <= arrived_at, 0, epoch_us(known_at) - epoch_us(arrived_at)) AS micros
    FROM priced_lines LEFT JOIN late_customers USING (customer_id)
)
SELECT line_no, customer_id,
    CASE WHEN micros = 0 THEN 'immediate' WHEN micros <= 86400000000 THEN 'waited' ELSE 'expired' END AS status,
    CASE WHEN micros <= 86400000000 THEN micros END AS wait_micros
FROM waits
