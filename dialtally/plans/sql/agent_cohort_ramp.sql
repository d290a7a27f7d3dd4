WITH dated AS (
    SELECT
        agent,
        is_set,
        call_day,
        CAST(date_trunc('week', min(call_day) OVER (PARTITION BY agent)) AS DATE) AS cohort_week
    FROM $typed_calls
    WHERE agent IS NOT NULL AND call_day BETWEEN DATE '2024-02-05' AND DATE '2024-03-31'
),
cohorts AS (SELECT cohort_week, count(DISTINCT agent) AS members FROM dated GROUP BY cohort_week)
SELECT
    cohort_week,
    CAST((call_day - cohort_week) // 7 AS INTEGER) AS tenure_week,
    count(DISTINCT agent) AS active_agents,
    active_agents / max(members) AS retention,
    count(*) AS calls,
    count(*) FILTER (is_set) AS sets,
    sets / calls AS set_rate
FROM dated
JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, tenure_week
