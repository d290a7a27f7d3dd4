SELECT
    row_number() OVER (
        ORDER BY sets DESC NULLS LAST, agent_name NULLS LAST, utilization_pct NULLS LAST
    ) AS place,
    agent_name,
    sets,
    regexp_replace(
        CAST(CAST(round_even(utilization_pct * 100, 0) / 100 AS DECIMAL(38, 2)) AS VARCHAR),
        '0\z',
        ''
    ) || '%' AS utilization_label
FROM $agent_scorecard
