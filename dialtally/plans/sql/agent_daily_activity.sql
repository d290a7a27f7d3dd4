WITH called AS (
    SELECT agent, call_day AS activity_day, count(*) AS calls, count(*) FILTER (is_set) AS sets
    FROM $typed_calls
    WHERE agent IS NOT NULL AND call_day IS NOT NULL
    GROUP BY ALL
),
worked AS (
    SELECT agent, work_day AS activity_day, CAST(sum(calling_seconds) AS BIGINT) AS seconds
    FROM $typed_states
    WHERE email IS NOT NULL AND work_day IS NOT NULL
    GROUP BY ALL
)
SELECT
    agent,
    activity_day,
    coalesce(c.calls, 0) AS calls,
    coalesce(c.sets, 0) AS sets,
    coalesce(w.seconds, 0) AS calling_seconds,
    coalesce(c.sets, 0) * 3600 / nullif(w.seconds, 0) AS sets_per_hour
FROM called AS c
FULL JOIN worked AS w USING (agent, activity_day)
