SELECT
    CAST(logged_at AS DATE) AS logged_day,
    count(*) AS row_count,
    count(*) - count(DISTINCT (call_id, logged_at)) AS repeats,
    count(DISTINCT (call_id, logged_at)) FILTER (logged_at > first_saved) AS edits,
    count(*) FILTER (caller IS NULL) AS no_caller,
    count(*) FILTER (call_time IS NULL) AS no_time,
    count(call_time) - count(call_ts) AS bad_time,
    count(*) FILTER (logged_at > call_ts + INTERVAL 24 HOURS) AS late_rows,
    count(*) FILTER (bonus IS NULL) AS no_bonus,
    count(*) FILTER (NOT regexp_full_match(bonus, '[$]\d+\.\d\d')) AS odd_bonus
FROM (SELECT *, min(logged_at) OVER (PARTITION BY call_id) AS first_saved FROM $typed_calls)
GROUP BY logged_day
