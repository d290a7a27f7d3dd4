"""Materialize and cache intermediate results in ways that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dialtally.sources.files import join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dialtally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path below the shared folder that ``spark.checkpoint.dir`` names.

    All paths of one application lie in one ``dialtally-<application id>`` folder, which the
    storage's retention policy may expire once the application has ended.
    """
    app_dir_name = f"dialtally-{spark.sparkContext.applicationId}"
    return join_path(
        _get_checkpoint_root(spark), app_dir_name, f"{prefix}-{uuid.uuid4().hex}"
    )


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return ``output_dir/name``, or a new scratch path if ``output_dir`` is None."""
    return (
        new_scratch_path(spark, name)
        if output_dir is None
        else join_path(output_dir, name)
    )


def materialize(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Eagerly write a DataFrame to scratch storage as Parquet and read it back.

    This truncates lineage like a checkpoint, but still allows column pruning and lets joins be
    planned with the table's actual size. Filters on ``partition_by`` columns prune partitions.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "step")
    frame.write.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lost cache blocks are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
