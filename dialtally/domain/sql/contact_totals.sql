-- Every row of the contact crosstab with its login and total.
SELECT
    email,
    split_part(email, '@', 1) AS agent,
    CAST(coalesce(list_sum(list_value(*COLUMNS('^n_'))), 0) AS BIGINT) AS contacts
FROM contact_counts
