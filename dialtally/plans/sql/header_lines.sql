SELECT file_id, line_no, c0, c1 FROM timecard_lines WHERE c0 LIKE '%ID:%'
