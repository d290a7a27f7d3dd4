SELECT
    email,
    round_even(on_call * 100, 0) / 100 AS on_call,
    round_even(ready * 100, 0) / 100 AS ready
FROM $unrounded_state_hours
