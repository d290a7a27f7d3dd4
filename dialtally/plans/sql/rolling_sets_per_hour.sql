SELECT
    a.agent,
    a.activity_day,
    count(*) AS active_days,
    CAST(sum(w.sets) AS BIGINT) AS sets_7d,
    CAST(sum(w.calling_seconds) AS BIGINT) AS calling_seconds_7d,
    sets_7d * 3600 / nullif(calling_seconds_7d, 0) AS sets_per_hour_7d
FROM $agent_daily_activity AS a
JOIN $agent_daily_activity AS w
    ON w.agent = a.agent AND w.activity_day BETWEEN a.activity_day - 6 AND a.activity_day
GROUP BY a.agent, a.activity_day
