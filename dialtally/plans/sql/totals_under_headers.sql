SELECT file_id, line_no, header_line, employee_no, listed_name, paid
FROM $block_lines
WHERE is_total AND header_line IS NOT NULL
