SELECT last_name, first_name, email AS account, agent_group AS team FROM dial_counts
