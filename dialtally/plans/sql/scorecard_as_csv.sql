SELECT * FROM $agent_scorecard
