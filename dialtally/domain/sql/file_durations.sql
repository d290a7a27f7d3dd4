-- The two calling states of every state record with an account, as hours, minutes and seconds.
WITH durations AS (
    SELECT
        file_id,
        cells[list_position(header, 'AGENT')] AS email,
        unnest(['On Call', 'Ready']) AS state_name,
        cells[list_position(header, state_name || ' / AGENT STATE TIME')] AS duration
    FROM $export_records
    WHERE kind = 'states' AND record_no > 1
)
SELECT
    * EXCLUDE (duration),
    CASE
        WHEN regexp_full_match(duration, '\d{1,6}:\d{1,6}:\d{1,6}')
            THEN CAST(string_split(duration, ':') AS BIGINT[])
        ELSE [0, 0, 0]
    END AS p
FROM durations
WHERE email IS NOT NULL
