WITH first_view AS (
    SELECT *
    FROM $typed_calls
    WHERE logged_at < TIMESTAMP '2024-03-25 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY logged_at DESC) = 1
),
credits AS (
    SELECT agent, call_id, bool_or(is_first) AS in_first, bool_or(NOT is_first) AS in_final
    FROM (SELECT *, true AS is_first FROM first_view UNION ALL SELECT *, false FROM $latest_calls)
    WHERE is_set AND agent IS NOT NULL AND call_day BETWEEN DATE '2024-02-12' AND DATE '2024-03-24'
    GROUP BY agent, call_id
)
SELECT
    agent,
    count(*) FILTER (in_first) AS first_sets,
    count(*) FILTER (in_final) AS final_sets,
    count(*) FILTER (NOT in_first) AS gained,
    count(*) FILTER (NOT in_final) AS lost
FROM credits
GROUP BY agent
HAVING gained + lost > 0
