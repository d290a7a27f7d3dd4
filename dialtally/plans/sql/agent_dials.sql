SELECT
    agent,
    contacts,
    sets,
    agent_name,
    last_name,
    dials,
    round_even(sets / nullif(dials, 0) * 100 * 100, 0) / 100 AS sets_per_dial_pct,
    round_even(sets / nullif(contacts, 0) * 100, 0) / 100 AS sets_per_contact
FROM $agent_contacts
JOIN $dial_totals USING (agent)
WHERE email IS NOT NULL
