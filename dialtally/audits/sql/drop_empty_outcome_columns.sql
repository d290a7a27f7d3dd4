SELECT
    table_name,
    column_name,
    count(c.calls) AS filled_rows,
    CAST(coalesce(sum(c.calls), 0) AS BIGINT) AS calls,
    filled_rows > 0 AS kept
FROM $outcome_cells AS c
GROUP BY table_name, column_name
