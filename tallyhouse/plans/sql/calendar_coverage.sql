SELECT calendar.*, count(sales_id) AS fact_rows, sum(total_sales_amount)::DECIMAL(20, 2) AS total_sales
FROM calendar LEFT JOIN sales_fact USING (date_id)
GROUP BY ALL
