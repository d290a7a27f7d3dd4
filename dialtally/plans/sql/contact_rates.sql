SELECT
    agent,
    contacts / nullif(dials, 0) * 100 AS contacts_per_dial_pct,
    dials / nullif(contacts, 0) AS dials_per_contact
FROM $dials_beside_contacts
