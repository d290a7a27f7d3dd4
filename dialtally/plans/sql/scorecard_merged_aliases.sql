WITH merged AS (
    SELECT agent, CAST(sum(sets) AS BIGINT) AS sets FROM $agent_sets GROUP BY agent
),
productivity AS (
    SELECT
        agent_name,
        dials,
        contacts,
        sets,
        round_even(sets / nullif(dials, 0) * 100 * 100, 0) / 100 AS sets_per_dial_pct,
        round_even(sets / nullif(contacts, 0) * 100, 0) / 100 AS sets_per_contact,
        calling_hours,
        CAST(floor(calling_hours) AS BIGINT) AS whole_hours,
        calling_hours_rounded,
        round_even(sets / nullif(calling_hours_rounded, 0) * 100, 0) / 100 AS sets_per_hour
    FROM merged
    JOIN $contact_totals AS c USING (agent)
    JOIN $dial_totals AS d USING (agent)
    JOIN $snapped_hours USING (agent)
    WHERE c.email IS NOT NULL AND d.email IS NOT NULL
)
SELECT *, calling_hours / nullif(p.paid_hours, 0) * 100 AS utilization_pct
FROM productivity
FULL JOIN $paid_hours AS p USING (agent_name)
