-- DuckDB measures edit distance in bytes, so logins and names are respelled with one byte per
-- character. That works for tables with up to 127 different characters in them.
WITH texts AS (
    SELECT agent AS original FROM $typed_calls
    UNION SELECT lower(agent) FROM $dial_totals
    UNION SELECT lower(agent_name) FROM $payroll_match_audit
),
letters AS (
    SELECT letter, chr(CAST(row_number() OVER (ORDER BY letter) AS INTEGER)) AS code
    FROM (SELECT DISTINCT unnest(regexp_extract_all(original, '(?s).')) AS letter FROM texts)
)
SELECT
    original,
    translate(
        original,
        (SELECT string_agg(letter, '' ORDER BY letter) FROM letters),
        (SELECT string_agg(code, '' ORDER BY letter) FROM letters)
    ) AS spelling
FROM texts
