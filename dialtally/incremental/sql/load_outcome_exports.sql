WITH spread AS (
    SELECT *, unnest(header) AS heading, generate_subscripts(header, 1) AS column_no
    FROM $export_records
    WHERE kind IN ('dials', 'contacts') AND is_current AND record_no > 1
)
SELECT
    file_id,
    record_no,
    CAST(column_no AS INTEGER) AS column_no,
    site,
    week_start,
    kind,
    cells[list_position(header, 'AGENT')] AS email,
    left(heading, length(heading) - length(' / CALLS count')) AS outcome,
    CASE
        WHEN regexp_full_match(cells[column_no], '\d{1,9}') THEN CAST(cells[column_no] AS BIGINT)
    END AS calls
FROM spread
WHERE ends_with(heading, ' / CALLS count') AND cells[column_no] IS NOT NULL
