SELECT
    email,
    CAST(coalesce(sum(on_call_seconds), 0) AS BIGINT) AS on_call_seconds,
    CAST(coalesce(sum(ready_seconds), 0) AS BIGINT) AS ready_seconds
FROM $typed_states
WHERE email IS NOT NULL
GROUP BY email
