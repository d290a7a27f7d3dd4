SELECT call_id, call_day, caller, bonus
FROM $typed_calls
WHERE call_day BETWEEN DATE '2024-02-12' AND DATE '2024-03-24'
