WITH known AS (SELECT DISTINCT agent AS suggested_login FROM $dial_totals WHERE email IS NOT NULL),
strangers AS (
    SELECT agent, count(*) FILTER (is_set) AS sets
    FROM $typed_calls
    WHERE agent IS NOT NULL AND agent NOT IN (SELECT suggested_login FROM known)
    GROUP BY agent
)
SELECT
    agent,
    suggested_login,
    CAST(levenshtein(a.spelling, k.spelling) AS INTEGER) AS distance,
    sets
FROM strangers
JOIN $one_byte_spellings AS a ON a.original = agent
JOIN $one_byte_spellings AS k ON abs(length(k.spelling) - length(a.spelling)) <= 1
JOIN known ON k.original = lower(suggested_login)
WHERE distance <= 1
