WITH weekly AS (
    SELECT
        agent,
        CAST(date_trunc('week', activity_day) AS DATE) AS week_start,
        CAST(sum(sets) AS BIGINT) AS sets,
        CAST(sum(calling_seconds) AS BIGINT) AS calling_seconds
    FROM $agent_daily_activity
    GROUP BY ALL
),
placed AS (
    SELECT
        *,
        sets * 3600 / nullif(calling_seconds, 0) AS sets_per_hour,
        rank() OVER (PARTITION BY week_start ORDER BY sets DESC) AS place
    FROM weekly
)
SELECT p.*, p.sets - e.sets AS sets_change, e.place - p.place AS places_gained
FROM placed AS p
LEFT JOIN placed AS e ON e.agent = p.agent AND e.week_start = p.week_start - 7
