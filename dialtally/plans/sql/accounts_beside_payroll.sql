SELECT agent_name, email, p.paid_hours
FROM $account_names
FULL JOIN $paid_hours AS p USING (agent_name)
