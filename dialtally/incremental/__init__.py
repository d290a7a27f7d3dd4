"""Stored tables that are updated incrementally from batches instead of being recomputed.

Each ``merge_*`` function applies one batch within a ``TableStore`` transaction. Merges are
idempotent, and the result does not depend on how rows are batched or on batch order. Each has a
corresponding job that builds the table from a raw table's history.
"""
