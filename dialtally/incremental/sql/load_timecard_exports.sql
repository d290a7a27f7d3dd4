SELECT
    file_id,
    record_no,
    cells[1] AS c0,
    cells[2] AS c1,
    cells[3] AS c2,
    cells[4] AS c3,
    cells[5] AS c4,
    cells[6] AS c5
FROM $export_records
WHERE kind = 'timecard'
