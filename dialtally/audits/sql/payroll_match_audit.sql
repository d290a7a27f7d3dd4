WITH dialed AS (SELECT agent_name, count(*) AS n FROM $dial_totals GROUP BY agent_name),
listed AS (
    SELECT agent_name, count(*) AS n, sum(p.paid_hours) AS paid
    FROM $paid_hours AS p GROUP BY agent_name
)
SELECT
    agent_name,
    coalesce(dialed.n, 0) AS dialer_rows,
    coalesce(listed.n, 0) AS payroll_rows,
    paid AS paid_hours,
    CASE
        WHEN payroll_rows = 0 THEN 'dialer_only'
        WHEN dialer_rows = 0 THEN 'payroll_only'
        WHEN dialer_rows + payroll_rows = 2 THEN 'matched'
        ELSE 'ambiguous'
    END AS match_status
FROM dialed
FULL JOIN listed USING (agent_name)
WHERE agent_name IS NOT NULL
