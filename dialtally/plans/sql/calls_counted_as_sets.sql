SELECT call_id, caller, bonus FROM call_log WHERE bonus IS NULL OR bonus <> '$0.00'
