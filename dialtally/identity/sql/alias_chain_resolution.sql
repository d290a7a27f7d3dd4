WITH RECURSIVE walks (old_login, login, visited) AS (
    SELECT old_login, old_login, [old_login] FROM login_aliases
    UNION ALL
    SELECT w.old_login, a.new_login, list_append(w.visited, a.new_login)
    FROM walks AS w
    JOIN login_aliases AS a ON a.old_login = w.login
    WHERE NOT list_contains(w.visited, a.new_login)
),
ends AS (
    SELECT old_login, login AS final_login, CAST(len(visited) - 1 AS INTEGER) AS hops
    FROM walks
    WHERE login NOT IN (SELECT old_login FROM login_aliases WHERE old_login <> new_login)
)
SELECT old_login, final_login, hops, final_login IS NULL AS looped
FROM login_aliases
LEFT JOIN ends USING (old_login)
