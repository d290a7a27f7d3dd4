"""Helpers for reading corpus tables and joining per-document results back to their rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    isnull,
    lit,
    min_by,
    split,
    struct,
    xxhash64,
)

from dialtally.operators.sizing import (
    fits_broadcast,
    fits_one_task,
    get_shuffle_partitions,
)
from dialtally.sources.files import join_path

# Word delimiters (ASCII whitespace), for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
# Broadcast results up to this size on disk to avoid shuffling the corpus.
BROADCAST_BYTES = 16 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table, whose first column is the id.

    Text processing is CPU-intensive, so a table that would be read by one task is repartitioned.
    """
    df = spark.read.parquet(join_path(data_dir, f"{name}.parquet"))
    if fits_one_task(df):
        return df.repartition(get_shuffle_partitions(df), xxhash64(df.columns[0]))
    return df


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(name), lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of non-empty words."""
    return array_remove(split(text, f"[{WHITESPACE_CHARS}]"), "")


def packed(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack each document into a ``row`` struct to avoid name collisions with temporary columns."""
    aliased = [column.alias(name) for name, column in extra_columns.items()]
    return docs.select(struct("*").alias("row"), *aliased)


def row_key(*content_columns: str) -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different content."""
    return struct("doc_id", xxhash64(*content_columns).alias("content"))


def min_row_key() -> Column:
    """Return an aggregate that selects the ``key`` with the smallest id, ordering null ids last."""
    return min_by("key", struct(isnull("key.doc_id"), "key"))


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a hint to the narrow, materialized side of a join to avoid sorting the wide side.

    Uses a broadcast join if ``df`` is small enough, and a shuffle hash join otherwise.
    """
    is_small = fits_broadcast(df, BROADCAST_BYTES)
    return df.hint("broadcast" if is_small else "shuffle_hash")
