WITH raw AS (
    SELECT
        file_id,
        record_no,
        site,
        cells[list_position(header, 'AGENT')] AS email,
        cells[list_position(header, 'DATE')] AS day_text,
        [
            cells[list_position(header, state_name || ' / AGENT STATE TIME')]
            FOR state_name
            IN ['After Call Work', 'Login', 'Not Ready', 'On Call', 'Ready', 'Ringing']
        ] AS durations
    FROM $export_records
    WHERE kind = 'states' AND is_current AND record_no > 1
),
typed AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(day_text, '\d{4}/\d\d/\d\d') AND day_text NOT LIKE '0000%'
                THEN CAST(try_strptime(day_text, '%Y/%m/%d') AS DATE)
        END AS work_day,
        [
            CASE WHEN regexp_full_match(d, '\d{1,6}:\d{1,6}:\d{1,6}') THEN
                3600 * CAST(split_part(d, ':', 1) AS BIGINT)
                + 60 * CAST(split_part(d, ':', 2) AS BIGINT)
                + CAST(split_part(d, ':', 3) AS BIGINT)
            END
            FOR d IN durations
        ] AS seconds
    FROM raw
)
SELECT
    file_id,
    record_no,
    site,
    email,
    work_day,
    seconds[1] AS after_call_work_seconds,
    seconds[2] AS logged_in_seconds,
    seconds[3] AS not_ready_seconds,
    seconds[4] AS on_call_seconds,
    seconds[5] AS ready_seconds,
    seconds[6] AS ringing_seconds,
    CASE
        WHEN email IS NULL THEN 'no_agent'
        WHEN work_day IS NULL THEN 'bad_day'
        WHEN list_count(seconds) < list_count(durations) THEN 'bad_duration'
        ELSE 'ok'
    END AS load_status
FROM typed
