SELECT
    measure,
    count(figure) AS value_count,
    coalesce(sum(figure), 0) AS total,
    avg(figure) AS mean
FROM (
    -- The row of nulls keeps the measures of an empty scorecard.
    SELECT CAST(COLUMNS(* EXCLUDE (agent_name)) AS DOUBLE) FROM $agent_scorecard
    UNION ALL BY NAME
    SELECT NULL AS sets
)
UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
GROUP BY measure
