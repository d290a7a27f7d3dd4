SELECT DISTINCT call_id, logged_at, call_ts, login AS caller, is_set FROM $typed_calls
