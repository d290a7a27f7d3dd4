WITH RECURSIVE bearers AS (
    SELECT DISTINCT
        lower(split_part(email, '@', 1)) AS login,
        nullif(lower(trim(first_name, ' ')), '') AS first_name,
        nullif(lower(trim(last_name, ' ')), '') AS last_name
    FROM (
        SELECT email, first_name, last_name FROM dial_counts
        UNION ALL
        SELECT email, first_name, last_name FROM agent_states
    )
    WHERE email IS NOT NULL
),
links (login, other) AS (
    SELECT a.login, b.login FROM bearers AS a JOIN bearers AS b USING (first_name, last_name)
    UNION SELECT login, login FROM bearers
    UNION SELECT lower(old_login), lower(new_login) FROM login_aliases
    UNION SELECT lower(new_login), lower(old_login) FROM login_aliases
),
reached (login, other) AS (
    SELECT DISTINCT login, login FROM links
    UNION
    SELECT r.login, l.other FROM reached AS r JOIN links AS l ON l.login = r.other
)
SELECT login, min(other) AS person, count(*) AS group_size FROM reached GROUP BY login
