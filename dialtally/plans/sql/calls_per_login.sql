SELECT lower(caller) AS login, count(*) AS calls FROM call_log WHERE caller IS NOT NULL GROUP BY ALL
