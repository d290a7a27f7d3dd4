WITH changes AS (
    SELECT email, work_day, agent_group, first_name, last_name
    FROM $latest_days
    WINDOW by_day AS (PARTITION BY email ORDER BY work_day)
    QUALIFY row_number() OVER by_day = 1
        OR agent_group IS DISTINCT FROM lag(agent_group) OVER by_day
        OR first_name IS DISTINCT FROM lag(first_name) OVER by_day
        OR last_name IS DISTINCT FROM lag(last_name) OVER by_day
)
SELECT
    email,
    work_day AS valid_from,
    lead(work_day) OVER (PARTITION BY email ORDER BY work_day) AS valid_to,
    agent_group,
    first_name,
    last_name
FROM changes
