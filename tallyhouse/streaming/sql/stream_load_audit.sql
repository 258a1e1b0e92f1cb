WITH days AS (
    SELECT l.arrived_utc::DATE AS arrival_date, count(*) AS lines_in,
        count(*) FILTER (in_master AND outcome = 'fact') AS fact_lines,
        count(*) FILTER (NOT in_master) AS pending_lines
    FROM typed_lines AS l LEFT JOIN priced_lines USING (line_no)
    GROUP BY ALL
)
SELECT *, lines_in - fact_lines - pending_lines AS rejected_lines,
    (sum(fact_lines) OVER (ORDER BY arrival_date))::BIGINT AS facts_to_date
FROM days
