WITH needs (kind, headings) AS (
    VALUES
        ('calls', ['Date/Time', 'Caller', 'WT/SA Bonus']),
        ('contacts', ['AGENT']),
        ('dials', ['AGENT GROUP', 'AGENT', 'AGENT FIRST NAME', 'AGENT LAST NAME']),
        ('states', ['AGENT', 'On Call / AGENT STATE TIME', 'Ready / AGENT STATE TIME']),
        ('timecard', [])
),
batches AS (
    SELECT
        f.site,
        f.week_start,
        count(*) AS file_count,
        list(f.kind) AS received,
        list(f.kind) FILTER (
            f.is_current AND NOT coalesce(list_has_all(r.header, n.headings), false)
        ) AS broken
    FROM $ranked_files AS f
    LEFT JOIN $export_records AS r ON r.file_id = f.file_id AND r.record_no = 1
    LEFT JOIN needs AS n ON n.kind = f.kind
    GROUP BY ALL
)
SELECT
    site,
    week_start,
    file_count,
    (
        SELECT coalesce(string_agg(kind, ',' ORDER BY kind), '')
        FROM needs WHERE NOT list_contains(received, kind)
    ) AS missing_kinds,
    (
        SELECT coalesce(string_agg(kind, ',' ORDER BY kind), '')
        FROM needs WHERE list_contains(broken, kind)
    ) AS broken_kinds,
    NOT EXISTS (
        SELECT 1 FROM needs WHERE NOT list_contains(received, kind) OR list_contains(broken, kind)
    ) AS runnable
FROM batches
