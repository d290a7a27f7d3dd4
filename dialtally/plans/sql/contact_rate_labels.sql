SELECT
    agent,
    regexp_replace(printf('%.2f', round_even(contacts_per_dial_pct * 100, 0) / 100), '0\z', '')
        || '%' AS contact_rate_label
FROM $contact_rates
