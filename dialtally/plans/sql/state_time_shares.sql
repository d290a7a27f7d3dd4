WITH summed AS (
    SELECT
        coalesce(agent_group, '(none)') AS team,
        CAST(date_trunc('week', work_day) AS DATE) AS week_start,
        count(DISTINCT email) AS accounts,
        CAST(coalesce(sum(COLUMNS('_seconds')), 0) AS BIGINT)
    FROM $latest_days
    GROUP BY team, week_start
)
SELECT
    team,
    week_start,
    accounts,
    logged_in_seconds,
    on_call_seconds / nullif(logged_in_seconds, 0) AS on_call_share,
    ready_seconds / nullif(logged_in_seconds, 0) AS ready_share,
    after_call_work_seconds / nullif(logged_in_seconds, 0) AS after_call_work_share,
    not_ready_seconds / nullif(logged_in_seconds, 0) AS not_ready_share,
    ringing_seconds / nullif(logged_in_seconds, 0) AS ringing_share,
    (on_call_seconds + after_call_work_seconds)
        / nullif(on_call_seconds + after_call_work_seconds + ready_seconds, 0) AS occupancy
FROM summed
