SELECT
    time_bucket(INTERVAL 15 MINUTES, call_ts) - to_minutes(minutes_back) AS window_start,
    count(*) AS calls,
    count(*) FILTER (is_set) AS sets,
    sets / calls AS set_rate
FROM (SELECT call_ts, is_set, unnest([0, 15, 30, 45]) AS minutes_back FROM $typed_calls)
WHERE call_ts IS NOT NULL
GROUP BY window_start
