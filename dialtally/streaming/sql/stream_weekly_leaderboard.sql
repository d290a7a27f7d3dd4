WITH weekly AS (
    SELECT CAST(date_trunc('week', call_day) AS DATE) AS week_start, agent, count(*) AS sets
    FROM $latest_calls
    WHERE is_set AND agent IS NOT NULL AND call_day IS NOT NULL
    GROUP BY ALL
)
SELECT
    week_start,
    CAST(row_number() OVER (PARTITION BY week_start ORDER BY sets DESC, agent) AS INTEGER) AS place,
    agent,
    sets
FROM weekly
QUALIFY place <= 10
