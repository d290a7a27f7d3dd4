SELECT agent, count(*) AS sets
FROM $typed_calls
WHERE is_set AND login IS NOT NULL AND call_day BETWEEN DATE '2024-02-12' AND DATE '2024-03-24'
GROUP BY login, agent
