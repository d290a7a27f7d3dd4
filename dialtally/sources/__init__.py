"""Readers and writers for Parquet tables, CSV exports, reports and stored tables.

Nothing in this package deletes or overwrites a file. New output is written alongside the previous
version and committed with a marker, so a failed run leaves the last successful output intact.
"""
