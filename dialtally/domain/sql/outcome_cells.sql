-- Every count cell of both crosstabs, blank ones included. A row of nulls is added to each, so
-- that the columns of an empty crosstab show too.
SELECT 'dial_counts' AS table_name, email, agent_group, column_name, calls
FROM (SELECT * FROM dial_counts UNION ALL BY NAME SELECT NULL AS email)
UNPIVOT INCLUDE NULLS (calls FOR column_name IN (COLUMNS('^n_')))
UNION ALL
SELECT 'contact_counts', email, agent_group, column_name, calls
FROM (SELECT * FROM contact_counts UNION ALL BY NAME SELECT NULL AS email)
UNPIVOT INCLUDE NULLS (calls FOR column_name IN (COLUMNS('^n_')))
