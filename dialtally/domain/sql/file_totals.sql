-- The totals of every timecard file, with the header above each.
SELECT
    f.site,
    f.week_start,
    f.is_current,
    t.file_id,
    t.record_no,
    trim(substr(h.c0, strpos(h.c0, 'ID:') + 3), ' ') AS employee_no,
    h.c1 AS listed_name,
    TRY_CAST(t.c4 AS DOUBLE) AS paid
FROM $load_timecard_exports AS t
ASOF JOIN (SELECT * FROM $load_timecard_exports WHERE contains(c0, 'ID:')) AS h
    ON h.file_id = t.file_id AND t.record_no >= h.record_no
JOIN $ranked_files AS f ON f.file_id = t.file_id
WHERE (t.c0 || t.c1 || t.c2 || t.c3 || t.c5) IS NULL
    AND regexp_full_match(t.c4, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    AND isfinite(TRY_CAST(t.c4 AS DOUBLE))
