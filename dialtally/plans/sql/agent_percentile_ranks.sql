SELECT
    agent,
    team,
    sets_per_hour,
    percent_rank() OVER (ORDER BY sets_per_hour) AS overall_percentile,
    percent_rank() OVER (PARTITION BY team ORDER BY sets_per_hour) AS team_percentile,
    median(sets_per_hour) OVER (PARTITION BY team) AS team_median
FROM $agent_totals
WHERE calling_seconds > 0
