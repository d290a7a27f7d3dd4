-- Every cell that stands under a header cell of a headed export, and its value as a number.
WITH spread AS (
    SELECT *, unnest(header) AS column_name, generate_subscripts(header, 1) AS column_no
    FROM $export_records
    WHERE kind IN ('calls', 'dials', 'contacts', 'states')
)
SELECT
    * EXCLUDE (header, cells),
    cells[list_position(header, 'AGENT')] AS email,
    cells[column_no] AS cell,
    CASE
        WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(cell AS DOUBLE))
        THEN CAST(cell AS DOUBLE)
    END AS figure
FROM spread
