SELECT line_no, CASE WHEN outcome IS NULL THEN 'parse' WHEN NOT in_master THEN 'pending' ELSE outcome END AS outcome
FROM transaction_feed LEFT JOIN priced_lines USING (line_no)
