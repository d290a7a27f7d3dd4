-- Every row of the leads sheet with its time read and its login, agent, source and set flag.
SELECT *, CAST(call_ts AS DATE) AS call_day
FROM (
    SELECT
        c.*,
        lower(caller) AS login,
        coalesce(a.new_login, lower(caller)) AS agent,
        bonus IS DISTINCT FROM '$0.00' AS is_set,
        coalesce(nullif(lower(trim(lead_source, ' ')), ''), '(none)') AS source,
        CASE
            WHEN regexp_matches(call_time, '(^|/)0000') THEN NULL
            WHEN regexp_full_match(call_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(call_time, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(call_time, '\d\d?/\d\d?/\d{4} \d\d?:\d\d(:\d\d)?')
                THEN try_strptime(call_time, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M'])
        END AS call_ts
    FROM call_log AS c
    LEFT JOIN login_aliases AS a ON a.old_login = lower(c.caller)
)
