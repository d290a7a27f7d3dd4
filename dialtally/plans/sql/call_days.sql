SELECT call_id, call_time, call_day FROM $typed_calls
