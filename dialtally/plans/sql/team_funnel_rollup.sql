WITH summed AS (
    SELECT
        CASE WHEN grouping(t.team) = 1 THEN 'all' ELSE 'team' END AS rollup_level,
        coalesce(t.team, '(all)') AS team,
        count(*) AS agents,
        CAST(coalesce(sum(COLUMNS(['dials', 'contacts', 'sets', 'calling_seconds'])), 0) AS BIGINT)
    FROM $agent_totals AS t
    GROUP BY ROLLUP (t.team)
)
SELECT
    *,
    contacts / nullif(dials, 0) AS contacts_per_dial,
    sets / nullif(contacts, 0) AS sets_per_contact,
    sets * 3600 / nullif(calling_seconds, 0) AS sets_per_hour
FROM summed
