-- Every file of the inbox, and whether it is the current one of its batch and kind.
SELECT
    *,
    row_number() OVER (
        PARTITION BY site, week_start, kind ORDER BY received_at DESC, file_id DESC
    ) = 1 AS is_current
FROM export_files
