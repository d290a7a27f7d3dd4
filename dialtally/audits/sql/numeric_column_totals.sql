SELECT
    file_id,
    record_no,
    email,
    coalesce(sum(figure) FILTER (inferred_type = 'numeric'), 0) AS numeric_total,
    CAST(
        coalesce(
            sum(figure) FILTER (
                ends_with(c.column_name, ' / CALLS count') AND regexp_full_match(cell, '\d{1,9}')
            ),
            0
        ) AS BIGINT
    ) AS count_total
FROM $export_cells AS c
JOIN $export_column_types USING (file_id, column_no)
WHERE kind IN ('dials', 'contacts') AND is_current AND record_no > 1
GROUP BY file_id, record_no, email
