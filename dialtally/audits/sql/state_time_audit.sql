WITH checked AS (
    SELECT DISTINCT
        email,
        work_day,
        exported_at,
        logged_in_seconds,
        calling_seconds
            + coalesce(after_call_work_seconds, 0)
            + coalesce(not_ready_seconds, 0)
            + coalesce(ringing_seconds, 0) AS state_seconds,
        CASE
            WHEN list_bool_or([
                NOT regexp_full_match(d, '\d{1,6}:\d{1,6}:\d{1,6}')
                FOR d IN [after_call_work, logged_in, not_ready, on_call, ready, ringing]
            ]) THEN 'bad_duration'
            WHEN logged_in IS NULL THEN 'no_login'
            WHEN logged_in_seconds > 86400 THEN 'over_a_day'
            WHEN abs(logged_in_seconds - state_seconds) > 60 THEN 'unbalanced'
        END AS problem
    FROM $typed_states
    WHERE email IS NOT NULL AND work_day IS NOT NULL
)
SELECT * FROM checked WHERE problem IS NOT NULL
