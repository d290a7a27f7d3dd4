SELECT
    agent,
    calling_hours,
    CAST(round(calling_hours * 100) AS BIGINT) // 100 AS whole_hours,
    CAST(CAST(round(calling_hours * 100) AS BIGINT) % 100 AS INTEGER) AS hundredths
FROM $snapped_hours
