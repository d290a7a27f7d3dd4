"""Business definitions and rules for interpreting raw data, shared by all jobs."""
