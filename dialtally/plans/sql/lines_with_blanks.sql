SELECT * FROM timecard_lines WHERE (c0 || c1 || c2 || c3 || c4 || c5) IS NULL
