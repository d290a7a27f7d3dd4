SELECT
    c.call_id,
    c.agent,
    c.call_day,
    c.bonus,
    CASE WHEN count(s.email) = 0 THEN 'no_state_row' ELSE 'no_calling_time' END AS reason
FROM $latest_calls AS c
LEFT JOIN $typed_states AS s
    ON s.agent = c.agent AND s.work_day = c.call_day AND s.email IS NOT NULL
WHERE c.is_set
    AND c.agent IS NOT NULL
    AND c.call_day BETWEEN DATE '2024-02-12' AND DATE '2024-03-24'
GROUP BY c.call_id, c.agent, c.call_day, c.bonus
HAVING count(*) FILTER (s.calling_seconds > 0) = 0
