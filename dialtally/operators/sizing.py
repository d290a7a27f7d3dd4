"""Size estimates for choosing a query plan, read from statistics and config without running a job."""

from pyspark.sql import DataFrame


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session.

    Repartition to this number when the data is small but expensive to process: adaptive query
    execution would otherwise coalesce the partitions based on their size.
    """
    return _get_sql_conf(df).numShufflePartitions()


def scanned_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's input files. Unknown sizes count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def fits_broadcast(df: DataFrame, allowed_bytes: int = 0) -> bool:
    """Whether the frame's estimated size is within ``spark.sql.autoBroadcastJoinThreshold``.

    A caller that saves more than usual may allow ``worth_bytes``, unless broadcasts are turned off.
    """
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = _get_sql_conf(df).autoBroadcastJoinThreshold()
    return threshold >= 0 and estimated_bytes <= max(threshold, allowed_bytes)


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the total size of the DataFrame's input files fits in one scan partition.

    At this size, no key can be skewed enough to justify the extra passes needed to split it.
    """
    return scanned_bytes(df) <= _get_sql_conf(df).filesMaxPartitionBytes()
