WITH summed AS (
    SELECT
        coalesce(agent_group, '(none)') AS team,
        substr(column_name, 3) AS outcome,
        CAST(sum(calls) AS BIGINT) AS calls
    FROM $outcome_cells
    WHERE table_name = 'dial_counts'
    GROUP BY ALL
)
SELECT
    *,
    calls / sum(calls) OVER (PARTITION BY team) AS team_share,
    sum(calls) OVER (PARTITION BY outcome) / sum(calls) OVER () AS overall_share
FROM summed
WHERE calls > 0
