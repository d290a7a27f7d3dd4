SELECT * FROM $agent_sets ORDER BY sets DESC, agent
