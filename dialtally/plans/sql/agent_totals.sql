WITH counted AS (SELECT agent, sum(sets) AS n FROM $agent_sets GROUP BY agent),
dialed AS (
    SELECT agent, max(agent_group) AS team, sum(dials) AS n
    FROM $dial_totals WHERE email IS NOT NULL GROUP BY agent
),
reached AS (
    SELECT agent, sum(contacts) AS n FROM $contact_totals WHERE email IS NOT NULL GROUP BY agent
),
worked AS (
    SELECT agent, sum(calling_seconds) AS n
    FROM $typed_states WHERE email IS NOT NULL GROUP BY agent
)
SELECT
    agent,
    coalesce(team, '(none)') AS team,
    CAST(coalesce(dialed.n, 0) AS BIGINT) AS dials,
    CAST(coalesce(reached.n, 0) AS BIGINT) AS contacts,
    CAST(coalesce(counted.n, 0) AS BIGINT) AS sets,
    CAST(coalesce(worked.n, 0) AS BIGINT) AS calling_seconds,
    sets * 3600 / nullif(calling_seconds, 0) AS sets_per_hour
FROM counted
FULL JOIN dialed USING (agent)
FULL JOIN reached USING (agent)
FULL JOIN worked USING (agent)
