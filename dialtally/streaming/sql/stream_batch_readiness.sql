WITH arrivals AS (
    SELECT *, min(received_at) OVER (PARTITION BY site, week_start, kind) AS first_at
    FROM export_files
    WHERE kind IN ('calls', 'contacts', 'dials', 'states', 'timecard')
),
batches AS (
    SELECT
        site,
        week_start,
        count(*) AS file_count,
        count(DISTINCT kind) AS kinds_received,
        CASE WHEN kinds_received = 5 THEN max(first_at) END AS ready_at
    FROM arrivals
    GROUP BY site, week_start
)
SELECT b.*, count(*) FILTER (received_at > ready_at) AS files_after_ready
FROM batches AS b
JOIN arrivals USING (site, week_start)
GROUP BY ALL
