"""Data quality audits for input that the scorecard silently drops, duplicates or assumes valid."""
