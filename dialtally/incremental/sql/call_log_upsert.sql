SELECT call_id, call_time, caller, bonus, lead_id, lead_source, note, logged_at FROM $latest_calls
