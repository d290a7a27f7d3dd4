SELECT
    employee_no,
    c0 AS pay_type,
    count(*) AS pay_lines,
    coalesce(sum(figures[1]), 0) AS regular_hours,
    coalesce(sum(figures[2]), 0) AS ot1_hours,
    coalesce(sum(figures[3]), 0) AS ot2_hours,
    sum(figures[4]) AS paid_hours,
    coalesce(sum(figures[5]), 0) AS unpaid_hours
FROM $block_lines
WHERE header_line IS NOT NULL AND NOT is_header AND c0 IS NOT NULL AND paid IS NOT NULL
GROUP BY employee_no, c0
