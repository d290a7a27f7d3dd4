SELECT
    team,
    agent,
    rank() OVER (PARTITION BY team ORDER BY sets DESC) AS place,
    sets,
    sets / sum(sets) OVER (PARTITION BY team) AS team_share
FROM $agent_totals
WHERE sets > 0
QUALIFY place <= 3
