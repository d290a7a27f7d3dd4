SELECT site, week_start, employee_no, count(*) AS total_lines, sum(paid) AS paid_hours, file_id
FROM $file_totals
WHERE is_current
GROUP BY ALL
