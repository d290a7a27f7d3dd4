-- Every call sheet's sets per login within the sheet's own week.
SELECT file_id, lower(caller) AS login, coalesce(new_login, login) AS agent, count(*) AS sets
FROM $load_call_exports
JOIN export_files USING (file_id)
LEFT JOIN login_aliases ON old_login = lower(caller)
WHERE caller IS NOT NULL
    AND bonus IS DISTINCT FROM '$0.00'
    AND CAST(call_ts AS DATE) BETWEEN week_start AND week_start + 6
GROUP BY file_id, lower(caller), new_login
