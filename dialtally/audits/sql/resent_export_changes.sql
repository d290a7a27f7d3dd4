WITH figures AS (
    SELECT file_id, subject, CAST(sum(value) AS DOUBLE) AS value
    FROM (
        SELECT file_id, agent AS subject, sets AS value FROM $file_sets
        UNION ALL SELECT file_id, email, calls FROM $file_accounts
        UNION ALL SELECT file_id, email, 3600 * p[1] + 60 * p[2] + p[3] FROM $file_durations
        UNION ALL SELECT file_id, employee_no, paid FROM $file_totals
    )
    GROUP BY ALL
),
resends AS (
    SELECT
        * EXCLUDE (csv_text),
        lag(file_id) OVER (
            PARTITION BY site, week_start, kind ORDER BY received_at, file_id
        ) AS previous_file_id
    FROM export_files
),
subjects AS (
    SELECT DISTINCT r.file_id, subject, previous_file_id, site, week_start, kind
    FROM resends AS r
    JOIN figures AS f ON f.file_id IN (r.file_id, previous_file_id)
    WHERE previous_file_id IS NOT NULL
)
SELECT s.*, coalesce(o.value, 0) AS old_value, coalesce(n.value, 0) AS new_value
FROM subjects AS s
LEFT JOIN figures AS o ON o.file_id = s.previous_file_id AND o.subject = s.subject
LEFT JOIN figures AS n ON n.file_id = s.file_id AND n.subject = s.subject
WHERE abs(new_value - old_value) > 0.005
