WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY call_ts, call_id) AS nth
    FROM $latest_calls
    WHERE lead_id IS NOT NULL AND call_ts IS NOT NULL
),
journeys AS (
    SELECT
        arg_min(source, nth) AS source,
        min(nth) FILTER (is_set) AS calls_to_set,
        epoch(min(call_ts) FILTER (is_set)) - epoch(min(call_ts)) AS seconds_to_set
    FROM numbered
    GROUP BY lead_id
)
SELECT
    source,
    count(*) AS leads,
    count(calls_to_set) AS converted,
    avg(calls_to_set) AS mean_calls_to_set,
    median(seconds_to_set) AS median_seconds_to_set
FROM journeys
GROUP BY source
