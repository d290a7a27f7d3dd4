WITH priced AS (
    SELECT
        agent,
        CAST(date_trunc('week', call_day) AS DATE) AS week_start,
        CASE
            WHEN regexp_full_match(bonus, '-?[$]\d{1,3}(,\d{3}){0,2}\.\d\d')
                THEN CAST(regexp_replace(bonus, '[$,]', '', 'g') AS DECIMAL(18, 2)) * 100
        END AS cents
    FROM $latest_calls
    WHERE is_set AND agent IS NOT NULL AND call_day IS NOT NULL
)
SELECT
    agent,
    week_start,
    count(*) AS sets,
    CAST(coalesce(sum(cents), 0) AS BIGINT) AS bonus_cents,
    count(*) - count(cents) AS held_sets
FROM priced
GROUP BY agent, week_start
