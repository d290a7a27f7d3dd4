WITH batches AS (
    SELECT site, week_start, count(*) OVER (PARTITION BY site) AS weeks
    FROM $export_batch_validation
    WHERE runnable AND week_start >= '2024-03-04' AND week_start + 6 <= '2024-03-31'
),
used AS (
    SELECT site, weeks, week_start, file_id
    FROM $ranked_files
    JOIN batches USING (site, week_start)
    WHERE is_current
),
counted AS (
    SELECT site, weeks, agent, CAST(sum(sets) AS BIGINT) AS sets
    FROM $file_sets
    JOIN used USING (file_id)
    GROUP BY site, weeks, login, agent
),
crosstabs AS (
    SELECT
        site,
        kind,
        split_part(email, '@', 1) AS agent,
        last(agent_name ORDER BY week_start, record_no) AS agent_name,
        CAST(sum(calls) AS BIGINT) AS calls
    FROM $file_accounts
    JOIN used USING (file_id)
    GROUP BY site, kind, email
),
worked AS (
    SELECT site, split_part(email, '@', 1) AS agent, sum(hundredths) AS hundredths
    FROM (
        SELECT
            site,
            email,
            round_even(((sum(p[1]) + sum(p[2]) / 60) + sum(p[3]) / 3600) * 100, 0) AS hundredths
        FROM $file_durations
        JOIN used USING (file_id)
        GROUP BY site, email, state_name
    )
    GROUP BY site, email
),
productivity AS (
    SELECT
        site,
        weeks,
        d.agent_name,
        d.calls AS dials,
        c.calls AS contacts,
        sets,
        round_even(sets / nullif(dials, 0) * 100 * 100, 0) / 100 AS sets_per_dial_pct,
        round_even(sets / nullif(contacts, 0) * 100, 0) / 100 AS sets_per_contact,
        hundredths / 100 AS calling_hours,
        CAST(floor(hundredths / 100) AS BIGINT) AS whole_hours,
        floor((hundredths + 10) / 25) / 4 AS calling_hours_rounded,
        round_even(sets / nullif(calling_hours_rounded, 0) * 100, 0) / 100 AS sets_per_hour
    FROM counted
    JOIN crosstabs AS c USING (site, agent)
    JOIN crosstabs AS d USING (site, agent)
    JOIN worked USING (site, agent)
    WHERE c.kind = 'contacts' AND d.kind = 'dials'
),
employees AS (
    SELECT
        site,
        weeks,
        sum(paid) AS paid_hours,
        last(listed_name ORDER BY week_start, record_no) AS listed,
        trim(string_split(listed, ',')[2], ' ') AS typed,
        upper(left(typed, 1)) || lower(substr(typed, 2)) AS given
    FROM $file_totals
    JOIN used USING (site, week_start, file_id)
    GROUP BY site, weeks, employee_no
),
payroll AS (
    SELECT
        site, weeks, coalesce(first_name, given) || ' ' || left(listed, 1) AS agent_name, paid_hours
    FROM employees
    LEFT JOIN nicknames ON nickname = given
)
SELECT *, calling_hours / nullif(paid_hours, 0) * 100 AS utilization_pct
FROM productivity
FULL JOIN payroll USING (site, weeks, agent_name)
