SELECT email, agent_name FROM $dial_totals
