SELECT lower(caller) AS login, caller, count(*) AS calls
FROM call_log
WHERE caller IS NOT NULL
GROUP BY caller
