WITH totals AS (
    SELECT listed_name, paid, trim(string_split(listed_name, ',')[2], ' ') AS typed
    FROM $block_lines
    WHERE is_total AND header_line IS NOT NULL
),
named AS (
    SELECT *, upper(left(typed, 1)) || lower(substr(typed, 2)) AS given FROM totals
)
SELECT
    coalesce(n.first_name, given) || ' ' || left(listed_name, 1) AS agent_name,
    paid AS paid_hours
FROM named
LEFT JOIN nicknames AS n ON n.nickname = given
