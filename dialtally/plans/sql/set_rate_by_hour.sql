SELECT
    CAST(isodow(call_ts) AS INTEGER) AS week_day,
    CAST(hour(call_ts) AS INTEGER) AS call_hour,
    count(*) AS calls,
    count(*) FILTER (is_set) AS sets,
    sets / calls AS set_rate,
    count(DISTINCT agent) AS agents
FROM $typed_calls
WHERE call_ts IS NOT NULL
GROUP BY week_day, call_hour
