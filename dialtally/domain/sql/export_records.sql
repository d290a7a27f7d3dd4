-- Every record of every file in the inbox, with its cells and its file's first record.
WITH texts AS (
    SELECT
        * EXCLUDE (csv_text),
        list_filter(
            [
                regexp_replace(line, '\r?\n\z', '')
                FOR line IN regexp_extract_all(
                    regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])*\n?'
                )
            ],
            lambda line: line <> ''
        ) AS records
    FROM $ranked_files
),
records AS (
    SELECT
        * EXCLUDE (records),
        unnest(records) AS record,
        generate_subscripts(records, 1) AS record_no
    FROM texts
),
split AS (
    SELECT
        * EXCLUDE (record),
        [
            nullif(CASE WHEN c LIKE '"%' THEN replace(c[2:-2], '""', '"') ELSE c END, '')
            FOR c IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)
        ] AS cells
    FROM records
)
SELECT s.*, h.cells AS header
FROM split AS s
JOIN split AS h ON h.file_id = s.file_id AND h.record_no = 1
