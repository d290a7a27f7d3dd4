-- The latest version of each call.
SELECT *
FROM $typed_calls
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY logged_at DESC) = 1
