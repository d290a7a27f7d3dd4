WITH counted AS (
    SELECT agent, CAST(date_trunc('week', call_day) AS DATE) AS week_start, count(*) AS sets
    FROM $typed_calls
    WHERE is_set
    GROUP BY ALL
),
worked AS (
    SELECT
        agent,
        CAST(date_trunc('week', work_day) AS DATE) AS week_start,
        CAST(sum(calling_seconds) AS BIGINT) AS calling_seconds
    FROM $typed_states
    WHERE email IS NOT NULL
    GROUP BY ALL
)
SELECT *, sets * 3600 / nullif(calling_seconds, 0) AS sets_per_hour
FROM counted
JOIN worked USING (agent, week_start)
