SELECT email, string_split(email, '@')[1] AS agent FROM dial_counts
