SELECT
    file_id,
    CAST(column_no AS INTEGER) AS column_no,
    column_name,
    count(cell) FILTER (record_no > 1) AS filled_cells,
    count(figure) FILTER (record_no > 1) AS number_cells,
    CASE
        WHEN filled_cells = 0 THEN 'empty'
        WHEN filled_cells = number_cells THEN 'numeric'
        ELSE 'text'
    END AS inferred_type
FROM $export_cells
GROUP BY file_id, column_no, column_name
