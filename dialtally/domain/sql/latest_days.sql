-- The last export of each account's day.
SELECT *
FROM $typed_states
WHERE email IS NOT NULL AND work_day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY email, work_day ORDER BY exported_at DESC) = 1
