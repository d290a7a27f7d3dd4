-- Every crosstab record that names its account, with its display name and all its counts.
SELECT
    file_id,
    record_no,
    kind,
    cells[list_position(header, 'AGENT')] AS email,
    cells[list_position(header, 'AGENT FIRST NAME')] || ' '
        || left(cells[list_position(header, 'AGENT LAST NAME')], 1) AS agent_name,
    CAST(coalesce(list_sum([
        TRY_CAST(cells[n] AS BIGINT)
        FOR n IN range(1, len(header) + 1)
        IF header[n] LIKE '% / CALLS count' AND regexp_full_match(cells[n], '\d{1,9}')
    ]), 0) AS BIGINT) AS calls
FROM $export_records
WHERE kind IN ('dials', 'contacts') AND record_no > 1 AND email IS NOT NULL
