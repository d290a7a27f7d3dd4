SELECT
    c1 AS listed_name,
    upper(left(typed, 1)) || lower(substr(typed, 2)) AS first_name,
    left(c1, 1) AS last_initial
FROM (SELECT c1, trim(string_split(c1, ',')[2], ' ') AS typed FROM $header_lines)
