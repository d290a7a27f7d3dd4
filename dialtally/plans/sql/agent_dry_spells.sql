WITH numbered AS (
    SELECT
        *,
        count(*) FILTER (is_set) OVER (PARTITION BY agent ORDER BY call_ts, call_id) AS sets_so_far,
        count(*) FILTER (is_set) OVER (PARTITION BY agent) AS all_sets
    FROM $latest_calls
    WHERE agent IS NOT NULL AND call_ts IS NOT NULL
),
longest AS (
    SELECT agent, count(*) AS dry_calls, min(call_ts) AS spell_start, max(call_ts) AS spell_end
    FROM numbered
    WHERE NOT is_set
    GROUP BY agent, sets_so_far
    QUALIFY row_number() OVER (PARTITION BY agent ORDER BY dry_calls DESC, sets_so_far) = 1
),
agents AS (
    SELECT
        agent,
        count(*) AS calls,
        count(*) FILTER (NOT is_set AND sets_so_far = all_sets) AS current_spell
    FROM numbered
    GROUP BY agent
)
SELECT agent, calls, coalesce(dry_calls, 0) AS longest_spell, spell_start, spell_end, current_spell
FROM agents
LEFT JOIN longest USING (agent)
