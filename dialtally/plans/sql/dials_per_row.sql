SELECT CASE WHEN email IS NOT NULL THEN agent END AS agent, dials FROM $dial_totals
