SELECT
    email,
    work_day,
    agent_group,
    after_call_work_seconds,
    logged_in_seconds,
    not_ready_seconds,
    on_call_seconds,
    ready_seconds,
    ringing_seconds,
    exported_at
FROM $latest_days
