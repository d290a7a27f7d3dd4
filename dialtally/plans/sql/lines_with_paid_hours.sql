SELECT file_id, line_no, paid FROM $block_lines WHERE paid IS NOT NULL
