SELECT
    split_part(email, '@', 1) AS agent,
    round_even(on_call * 100, 0) / 100 + round_even(ready * 100, 0) / 100 AS calling_hours
FROM $unrounded_state_hours
