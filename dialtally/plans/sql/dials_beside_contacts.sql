SELECT agent, dials, contacts
FROM $dials_per_row
JOIN $contact_totals USING (agent)
WHERE email IS NOT NULL
