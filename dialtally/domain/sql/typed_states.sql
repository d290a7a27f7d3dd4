-- Every dialer state row with its day and its six durations read.
SELECT
    * EXCLUDE (work_day, seconds),
    split_part(email, '@', 1) AS agent,
    CASE
        WHEN regexp_full_match(work_day, '\d{4}/\d\d/\d\d') AND work_day NOT LIKE '0000%'
            THEN CAST(try_strptime(work_day, '%Y/%m/%d') AS DATE)
    END AS work_day,
    seconds[1] AS after_call_work_seconds,
    seconds[2] AS logged_in_seconds,
    seconds[3] AS not_ready_seconds,
    seconds[4] AS on_call_seconds,
    seconds[5] AS ready_seconds,
    seconds[6] AS ringing_seconds,
    coalesce(seconds[4], 0) + coalesce(seconds[5], 0) AS calling_seconds
FROM (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(d, '\d{1,6}:\d{1,6}:\d{1,6}') THEN
                3600 * CAST(split_part(d, ':', 1) AS BIGINT)
                + 60 * CAST(split_part(d, ':', 2) AS BIGINT)
                + CAST(split_part(d, ':', 3) AS BIGINT)
            END
            FOR d IN [after_call_work, logged_in, not_ready, on_call, ready, ringing]
        ] AS seconds
    FROM agent_states
)
