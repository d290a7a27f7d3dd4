-- The house tiers are a quarter-hour grid that is shifted by ten hundredths.
SELECT
    agent,
    round_even(h.calling_hours * 100, 0) / 100 AS calling_hours,
    floor((round_even(h.calling_hours * 100, 0) + 10) / 25) / 4 AS calling_hours_rounded
FROM $calling_hours AS h
