WITH names AS (
    SELECT agent_name, match_status, spelling
    FROM $payroll_match_audit
    JOIN $one_byte_spellings ON original = lower(agent_name)
),
pairs AS (
    SELECT
        p.agent_name AS payroll_name,
        d.agent_name AS dialer_name,
        CAST(levenshtein(p.spelling, d.spelling) AS INTEGER) AS distance
    FROM names AS p
    JOIN names AS d ON right(p.spelling, 1) = right(d.spelling, 1)
    WHERE p.match_status = 'payroll_only'
        AND d.match_status = 'dialer_only'
        AND (distance <= 1 OR left(p.spelling, 3) = left(d.spelling, 3))
)
SELECT
    payroll_name,
    CAST(row_number() OVER closest_first AS INTEGER) AS place,
    dialer_name,
    distance
FROM pairs
WINDOW closest_first AS (PARTITION BY payroll_name ORDER BY distance, dialer_name)
QUALIFY place <= 3
