WITH tiers (tier_start, tier_end, tier_step) AS (
    VALUES (0, 14, 0.0), (15, 39, 0.25), (40, 64, 0.5), (65, 89, 0.75), (90, 99, 1.0)
)
SELECT
    tier_start,
    CAST(tier_step AS DOUBLE) AS tier_step,
    count(*) AS accounts,
    sum(calling_hours) AS actual_hours,
    CAST(sum(whole_hours + tiers.tier_step) AS DOUBLE) AS tier_hours,
    sum(whole_hours + round(hundredths / 25) / 4) AS nearest_hours,
    count(*) FILTER (tiers.tier_step < round(hundredths / 25) / 4) AS accounts_short
FROM $hours_and_hundredths
JOIN tiers ON hundredths BETWEEN tier_start AND tier_end
GROUP BY tier_start, tiers.tier_step
