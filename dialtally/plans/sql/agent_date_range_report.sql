WITH ranges (range_start, range_end) AS (
    VALUES
        (DATE '2024-02-01', DATE '2024-02-29'),
        (DATE '2024-03-01', DATE '2024-03-31'),
        (DATE '2024-02-12', DATE '2024-03-24'),
        (DATE '2024-03-18', DATE '2024-03-24')
),
summed AS (
    SELECT
        range_start,
        range_end,
        agent,
        CAST(sum(sets) AS BIGINT) AS sets,
        round_even(sum(calling_seconds) / 3600 * 100, 0) AS hundredths
    FROM $agent_daily_activity
    JOIN ranges ON activity_day BETWEEN range_start AND range_end
    GROUP BY ALL
)
SELECT
    * EXCLUDE (hundredths),
    hundredths / 100 AS calling_hours,
    floor((hundredths + 10) / 25) / 4 AS calling_hours_rounded,
    round_even(sets / nullif(calling_hours_rounded, 0) * 100, 0) / 100 AS sets_per_hour
FROM summed
