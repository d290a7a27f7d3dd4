WITH compared AS (
    SELECT
        site,
        kind,
        week_start,
        header,
        lag(week_start) OVER by_week AS previous_week,
        lag(header) OVER by_week AS previous_header
    FROM $export_records
    WHERE kind IN ('calls', 'dials', 'contacts', 'states') AND is_current AND record_no = 1
    WINDOW by_week AS (PARTITION BY site, kind ORDER BY week_start)
)
SELECT DISTINCT
    site,
    kind,
    week_start,
    column_name,
    previous_week,
    CASE WHEN list_contains(header, column_name) THEN 'added' ELSE 'removed' END AS change_type
FROM (SELECT *, unnest(list_concat(header, previous_header)) AS column_name FROM compared)
WHERE previous_week IS NOT NULL
    AND column_name IS NOT NULL
    AND list_contains(header, column_name) <> list_contains(previous_header, column_name)
