-- Every timecard line with its cells c1 to c5 as numbers and the header of its block.
WITH numbered AS (
    SELECT
        *,
        coalesce(contains(c0, 'ID:'), false) AS is_header,
        [
            CASE
                WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(TRY_CAST(cell AS DOUBLE))
                THEN CAST(cell AS DOUBLE)
            END
            FOR cell IN [c1, c2, c3, c4, c5]
        ] AS figures,
        max(line_no) FILTER (contains(c0, 'ID:'))
            OVER (PARTITION BY file_id ORDER BY line_no) AS header_line
    FROM timecard_lines
)
SELECT
    n.*,
    n.figures[4] AS paid,
    n.figures[4] IS NOT NULL AND (n.c0 || n.c1 || n.c2 || n.c3 || n.c5) IS NULL AS is_total,
    trim(substr(h.c0, strpos(h.c0, 'ID:') + 3), ' ') AS employee_no,
    h.c1 AS listed_name
FROM numbered AS n
LEFT JOIN timecard_lines AS h ON h.file_id = n.file_id AND h.line_no = n.header_line
