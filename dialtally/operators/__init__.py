"""Domain-agnostic DataFrame transformations.

Each one preserves parallelism under data skew, when a single key has a large share of the rows.
"""
