"""Statistical estimates and ML models. All are seeded, so results are deterministic.

Only fixed-size parameters are collected to the driver; per-agent results stay in DataFrames.
"""
