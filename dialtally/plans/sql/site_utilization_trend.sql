WITH summed AS (
    SELECT
        site,
        week_start,
        count(*) AS report_rows,
        count(s.calling_hours + s.paid_hours) AS matched_rows,
        coalesce(sum(s.calling_hours) FILTER (s.paid_hours IS NOT NULL), 0) AS calling_hours,
        coalesce(sum(s.paid_hours) FILTER (s.calling_hours IS NOT NULL), 0) AS paid_hours
    FROM $weekly_site_scorecards AS s
    GROUP BY site, week_start
),
weeks AS (SELECT *, calling_hours / nullif(paid_hours, 0) * 100 AS utilization_pct FROM summed)
SELECT w.*, e.utilization_pct AS previous_utilization_pct
FROM weeks AS w
LEFT JOIN weeks AS e ON e.site = w.site AND e.week_start = w.week_start - 7
