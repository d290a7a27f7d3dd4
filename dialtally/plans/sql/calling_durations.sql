SELECT
    email,
    work_day,
    state_name,
    CAST(parts[1] AS BIGINT) AS hours,
    CAST(parts[2] AS BIGINT) AS minutes,
    CAST(parts[3] AS BIGINT) AS seconds
FROM (
    SELECT
        email,
        work_day,
        unnest(['on_call', 'ready']) AS state_name,
        unnest([
            CASE WHEN regexp_full_match(d, '\d{1,6}:\d{1,6}:\d{1,6}') THEN string_split(d, ':') END
            FOR d IN [on_call, ready]
        ]) AS parts
    FROM agent_states
)
