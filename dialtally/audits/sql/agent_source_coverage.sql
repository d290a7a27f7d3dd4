WITH counted AS (SELECT agent, sum(sets) AS all_sets, count(*) AS n FROM $agent_sets GROUP BY ALL),
dialed AS (SELECT agent, count(*) AS n FROM $dial_totals WHERE email IS NOT NULL GROUP BY ALL),
reached AS (SELECT agent, count(*) AS n FROM $contact_totals WHERE email IS NOT NULL GROUP BY ALL),
worked AS (
    SELECT agent, count(DISTINCT email) AS n FROM $typed_states WHERE email IS NOT NULL GROUP BY ALL
)
SELECT
    agent,
    CAST(coalesce(all_sets, 0) AS BIGINT) AS sets,
    coalesce(counted.n, 0) AS set_rows,
    coalesce(dialed.n, 0) AS dial_rows,
    coalesce(reached.n, 0) AS contact_rows,
    coalesce(worked.n, 0) AS state_accounts,
    set_rows * dial_rows * contact_rows * state_accounts AS report_rows,
    CASE report_rows WHEN 0 THEN 'dropped' WHEN 1 THEN 'once' ELSE 'multiplied' END AS coverage
FROM counted
FULL JOIN dialed USING (agent)
FULL JOIN reached USING (agent)
FULL JOIN worked USING (agent)
