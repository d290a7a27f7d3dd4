SELECT
    call_id,
    lead_id,
    call_ts,
    agent,
    lag(call_id) OVER in_order AS previous_call_id,
    lag(agent) OVER in_order AS previous_agent,
    date_diff('second', lag(call_ts) OVER in_order, call_ts) AS gap_seconds
FROM $latest_calls
WHERE is_set AND lead_id IS NOT NULL AND call_ts IS NOT NULL
WINDOW in_order AS (PARTITION BY lead_id ORDER BY call_ts, call_id)
QUALIFY gap_seconds <= 604800
