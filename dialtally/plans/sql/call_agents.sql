SELECT call_id, login, agent FROM $typed_calls
