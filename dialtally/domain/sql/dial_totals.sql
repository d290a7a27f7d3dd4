-- Every row of the dial crosstab with its login, display name and total.
SELECT
    email,
    agent_group,
    last_name,
    split_part(email, '@', 1) AS agent,
    first_name || ' ' || left(last_name, 1) AS agent_name,
    CAST(coalesce(list_sum(list_value(*COLUMNS('^n_'))), 0) AS BIGINT) AS dials
FROM dial_counts
