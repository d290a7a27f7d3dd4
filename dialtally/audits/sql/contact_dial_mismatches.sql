SELECT
    email,
    substr(column_name, 3) AS outcome,
    CAST(coalesce(sum(calls) FILTER (table_name = 'dial_counts'), 0) AS BIGINT) AS dial_calls,
    CAST(coalesce(sum(calls) FILTER (table_name = 'contact_counts'), 0) AS BIGINT) AS contact_calls,
    contact_calls - dial_calls AS difference,
    count(DISTINCT table_name) = 2 AS in_both
FROM $outcome_cells
WHERE email IS NOT NULL
    AND column_name IN (
        SELECT column_name FROM $outcome_cells GROUP BY ALL HAVING count(DISTINCT table_name) = 2
    )
GROUP BY email, column_name
HAVING difference <> 0
