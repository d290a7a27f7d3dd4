SELECT
    agent_name,
    dials,
    contacts,
    sets,
    sets_per_dial_pct,
    sets_per_contact,
    calling_hours,
    CAST(floor(calling_hours) AS BIGINT) AS whole_hours,
    calling_hours_rounded,
    sets / nullif(calling_hours_rounded, 0) AS sets_per_hour
FROM $agent_dials
JOIN $snapped_hours USING (agent)
