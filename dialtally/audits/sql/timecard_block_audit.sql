SELECT
    file_id,
    min(line_no) AS line_no,
    employee_no,
    count(*) FILTER (is_total) AS total_lines,
    coalesce(sum(paid) FILTER (is_total), 0) AS total_paid,
    coalesce(sum(paid) FILTER ((c0 || c1 || c2 || c3 || c5) IS NOT NULL), 0) AS detail_paid,
    CASE
        WHEN header_line IS NULL THEN 'no_header'
        WHEN total_lines = 0 THEN 'no_total'
        WHEN total_lines > 1 THEN 'many_totals'
        WHEN abs(total_paid - detail_paid) > 0.005 THEN 'mismatch'
        ELSE 'ok'
    END AS block_status
FROM $block_lines
GROUP BY file_id, header_line, employee_no
