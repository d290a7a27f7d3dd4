SELECT * EXCLUDE (agent_group, first_name, last_name) FROM dial_counts
