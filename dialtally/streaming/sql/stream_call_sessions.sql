WITH moments AS (
    SELECT
        agent,
        call_ts,
        count(*) AS calls,
        count(*) FILTER (is_set) AS sets,
        lag(call_ts) OVER (PARTITION BY agent ORDER BY call_ts) AS previous_ts
    FROM $typed_calls
    WHERE agent IS NOT NULL AND call_ts IS NOT NULL
    GROUP BY agent, call_ts
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (call_ts > previous_ts + INTERVAL 1800 SECONDS)
            OVER (PARTITION BY agent ORDER BY call_ts) AS session_no
    FROM moments
)
SELECT
    agent,
    min(call_ts) AS session_start,
    max(call_ts) AS session_end,
    CAST(sum(calls) AS BIGINT) AS calls,
    CAST(sum(sets) AS BIGINT) AS sets
FROM numbered
GROUP BY agent, session_no
