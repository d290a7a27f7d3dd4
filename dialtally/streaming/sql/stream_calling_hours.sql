SELECT
    email,
    count(*) AS work_days,
    max(work_day) AS last_day,
    CAST(sum(calling_seconds) AS BIGINT) AS calling_seconds
FROM $latest_days
GROUP BY email
