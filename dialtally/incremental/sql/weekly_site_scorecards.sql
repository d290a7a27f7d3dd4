WITH used AS (SELECT site, week_start, file_id FROM $ranked_files WHERE is_current),
counted AS (SELECT site, week_start, agent, sets FROM $file_sets JOIN used USING (file_id)),
crosstabs AS (
    SELECT *, split_part(email, '@', 1) AS agent FROM $file_accounts JOIN used USING (file_id)
),
worked AS (
    SELECT site, week_start, split_part(email, '@', 1) AS agent, sum(hundredths) AS hundredths
    FROM (
        SELECT
            file_id,
            email,
            round_even(((sum(p[1]) + sum(p[2]) / 60) + sum(p[3]) / 3600) * 100, 0) AS hundredths
        FROM $file_durations
        GROUP BY file_id, email, state_name
    )
    JOIN used USING (file_id)
    GROUP BY site, week_start, email
),
productivity AS (
    SELECT
        site,
        week_start,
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
    JOIN crosstabs AS c USING (site, week_start, agent)
    JOIN crosstabs AS d USING (site, week_start, agent)
    JOIN worked USING (site, week_start, agent)
    WHERE c.kind = 'contacts' AND d.kind = 'dials'
),
payroll AS (
    SELECT
        site,
        week_start,
        coalesce(first_name, given) || ' ' || left(listed_name, 1) AS agent_name,
        paid AS paid_hours
    FROM (
        SELECT
            *,
            trim(string_split(listed_name, ',')[2], ' ') AS typed,
            upper(left(typed, 1)) || lower(substr(typed, 2)) AS given
        FROM $file_totals
        WHERE is_current
    )
    LEFT JOIN nicknames ON nickname = given
)
SELECT *, calling_hours / nullif(paid_hours, 0) * 100 AS utilization_pct
FROM (SELECT * FROM productivity FULL JOIN payroll USING (site, week_start, agent_name))
SEMI JOIN (SELECT * FROM $export_batch_validation WHERE runnable) USING (site, week_start)
