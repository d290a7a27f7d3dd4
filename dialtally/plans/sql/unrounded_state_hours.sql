WITH per_state AS (
    SELECT
        email,
        state_name,
        coalesce((sum(hours) + sum(minutes) / 60) + sum(seconds) / 3600, 0) AS state_hours
    FROM $calling_durations
    WHERE email IS NOT NULL
    GROUP BY email, state_name
)
SELECT
    email,
    max(state_hours) FILTER (state_name = 'on_call') AS on_call,
    max(state_hours) FILTER (state_name = 'ready') AS ready
FROM per_state
GROUP BY email
