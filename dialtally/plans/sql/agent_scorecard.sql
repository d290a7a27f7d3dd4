SELECT
    * REPLACE (round_even(sets_per_hour * 100, 0) / 100 AS sets_per_hour),
    calling_hours / nullif(p.paid_hours, 0) * 100 AS utilization_pct
FROM $agent_productivity
FULL JOIN $paid_hours AS p USING (agent_name)
