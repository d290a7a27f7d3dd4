WITH centered AS (
    SELECT
        email,
        work_day,
        calling_seconds,
        median(calling_seconds) OVER (PARTITION BY email) AS median_seconds
    FROM $latest_days
    QUALIFY count(*) OVER (PARTITION BY email) >= 10
),
judged AS (
    SELECT *, median(abs(calling_seconds - median_seconds)) OVER (PARTITION BY email) AS mad_seconds
    FROM centered
)
SELECT *, (calling_seconds - median_seconds) / mad_seconds AS score
FROM judged
WHERE mad_seconds > 0 AND abs(calling_seconds - median_seconds) > 5 * mad_seconds
