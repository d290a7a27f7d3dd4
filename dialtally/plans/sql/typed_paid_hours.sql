SELECT
    CAST(file_id AS VARCHAR) AS file_id,
    line_no,
    paid,
    TRY_CAST(trunc(paid) AS BIGINT) AS whole_hours
FROM $block_lines
