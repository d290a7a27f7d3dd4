WITH raw AS (
    SELECT
        *,
        cells[list_position(header, 'Date/Time')] AS call_time,
        CASE
            WHEN regexp_matches(call_time, '(^|/)0000') THEN NULL
            WHEN regexp_full_match(call_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(call_time, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(call_time, '\d\d?/\d\d?/\d{4} \d\d?:\d\d(:\d\d)?')
                THEN try_strptime(call_time, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M'])
        END AS call_ts
    FROM $export_records
    WHERE kind = 'calls' AND record_no > 1
)
SELECT
    file_id,
    record_no,
    site,
    call_ts,
    cells[list_position(header, 'Caller')] AS caller,
    cells[list_position(header, 'WT/SA Bonus')] AS bonus,
    CASE
        WHEN NOT list_has_all(header, ['Date/Time', 'Caller', 'WT/SA Bonus']) THEN 'bad_header'
        WHEN call_time IS NULL THEN 'no_time'
        WHEN call_ts IS NULL THEN 'bad_time'
        ELSE 'ok'
    END AS load_status
FROM raw
