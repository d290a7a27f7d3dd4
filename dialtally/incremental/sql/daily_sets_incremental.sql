SELECT agent, call_day, count(*) AS calls, count(*) FILTER (is_set) AS sets
FROM $latest_calls
WHERE agent IS NOT NULL AND call_day IS NOT NULL
GROUP BY agent, call_day
