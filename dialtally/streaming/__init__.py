"""Tables maintained incrementally by Structured Streaming.

Calls can arrive days late and each one earns a bonus, so no query uses a watermark. When state is
no larger than the result, a query uses a streaming aggregation in update mode. When state would be
as large as the log itself, or one stream feeds several tables, it is kept in partitioned stored
tables, and each micro-batch reads only the affected partitions.

Each ``start_*`` function starts a query that keeps a store up to date. The matching ``stream_*``
job runs that query over a raw table's currently available files and returns the stored result.
"""
