SELECT agent, contacts, sets
FROM $contact_totals
JOIN $agent_sets USING (agent)
WHERE email IS NOT NULL
