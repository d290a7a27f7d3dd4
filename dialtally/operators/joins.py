"""Skew-resistant equi-joins. Null join keys never match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    xxhash64,
)

from dialtally.operators.aggregates import count_per_key, union_by_name
from dialtally.operators.sizing import (
    fits_broadcast,
    fits_one_task,
    get_shuffle_partitions,
)
from dialtally.sources.scratch import materialize

ROWS_PER_SALT = 10_000
# This many splits per task are enough to balance the load.
SPLITS_PER_TASK = 4
# Streaming keys cannot be counted in advance, so every key gets this many salts.
STREAM_SALT_COUNT = 16
# With at most this many rows per key on one side, join output is linear in the other side's size.
MAX_UNSKEWED_ROWS_PER_KEY = 16
PAIRS_PER_SPLIT = 100_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    origin: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left-join possibly skewed ``rows`` to a ``lookup`` with at most one row per key.

    The lookup is broadcast if it is small enough. Otherwise each hot key is salted in proportion
    to its row count, and only the lookup rows for those keys are replicated. The salt is derived
    from the input partition ID, so it is deterministic across task retries.

    If ``rows`` is expensive to compute, pass its source as ``origin`` to count keys there instead.
    """
    keys = list(on)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), keys, "left")
    if rows.isStreaming:
        salt_count = lit(STREAM_SALT_COUNT)
    elif fits_one_task(rows):
        return rows.join(lookup, keys, "left")
    else:
        hot_keys = broadcast(
            _find_hot_keys(rows if origin is None else origin, keys, rows_per_salt)
        )
        rows = _with_salt_count(rows, hot_keys, keys)
        lookup = _with_salt_count(lookup, hot_keys, keys)
        salt_count = coalesce("_ways", lit(1))
    salted_rows = rows.withColumn("_salt", pmod(spark_partition_id(), salt_count)).drop(
        "_ways"
    )
    replicated_lookup = lookup.withColumn("_salt", _explode_range(salt_count)).drop(
        "_ways"
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], "left").drop("_salt")


def _find_hot_keys(rows: DataFrame, keys: list[str], rows_per_salt: int) -> DataFrame:
    """Return the most frequent keys, including null keys, as ``_hot`` with their salt counts.

    With N splits, at most N keys can be larger than one split. Keeping only the top N bounds the
    result by the task count, so it can be broadcast regardless of input size.
    """
    max_splits = SPLITS_PER_TASK * get_shuffle_partitions(rows)
    salt_count = least(ceil(col("_rows") / rows_per_salt), lit(max_splits))
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .where(col("_rows") > rows_per_salt)
        .orderBy(desc("_rows"), *keys)
        .limit(max_splits)
        .select(struct(*keys).alias("_hot"), salt_count.cast("int").alias("_ways"))
    )


def _with_salt_count(df: DataFrame, hot_keys: DataFrame, keys: list[str]) -> DataFrame:
    join_conditions = [col(key).eqNullSafe(col("_hot")[key]) for key in keys]
    return df.join(hot_keys, join_conditions, "left").drop("_hot")


def replace_from_lookup(
    rows: DataFrame,
    col_name: str,
    replacements: DataFrame,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Replace values in ``col_name`` using a two-column lookup table of (old, new) values.

    Unmatched values and nulls are unchanged, and replacements are not applied recursively.
    """
    joined = lookup_join(
        rows, replacements.toDF(col_name, "_replacement"), [col_name], origin
    )
    return joined.withColumn(col_name, coalesce("_replacement", col_name)).select(
        *rows.columns
    )


def matching_pairs(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join that handles skew on either or both sides.

    The keys of ``right`` are counted first, so it should be the side that is cheaper to compute.
    """
    keys = list(on)
    if _has_high_fanout_key(right, keys):
        return _grid_salted_join(materialize(left), materialize(right), keys)
    return _splittable_join(left, right, keys)


def _has_high_fanout_key(rows: DataFrame, keys: list[str]) -> bool:
    return (
        not count_per_key(rows, keys, "_rows")
        .where(col("_rows") > MAX_UNSKEWED_ROWS_PER_KEY)
        .isEmpty()
    )


def _plan_salt_grids(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys with the largest join output, with a salt count for each side.

    As in ``_find_hot_keys``, the result size is bounded by the task count.
    """
    max_splits = SPLITS_PER_TASK * get_shuffle_partitions(left)
    pair_count = col("_lefts").cast("double") * col("_rights")
    split_count = least(ceil(pair_count / PAIRS_PER_SPLIT), lit(max_splits))
    # Square grid cells minimize row replication.
    left_splits = least(
        ceil(sqrt(split_count * col("_lefts") / col("_rights"))), split_count
    )
    return (
        count_per_key(left, keys, "_lefts")
        .join(count_per_key(right, keys, "_rights"), keys)
        .where(pair_count > PAIRS_PER_SPLIT)
        .orderBy(pair_count.desc(), *keys)
        .limit(max_splits)
        .select(
            *keys,
            left_splits.alias("_left"),
            ceil(split_count / left_splits).alias("_right"),
        )
    )


def _grid_salted_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join two materialized DataFrames, salting high-fanout keys over a two-dimensional grid.

    Adaptive query execution (AQE) detects skew from input size, so it misses keys that are small
    on both sides but produce a huge output. Each row of such a key gets one salt for its own side
    and is replicated across all salts of the other side.
    """
    salt_grids = broadcast(materialize(_plan_salt_grids(left, right, keys)))
    if salt_grids.isEmpty():
        return _splittable_join(left, right, keys)
    salted_keys = [*keys, "_left", "_right"]

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        # File name and row index distinguish duplicate rows and are stable across task retries.
        position_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
        skewed_rows = rows.withColumn("_place", position_hash).join(salt_grids, keys)
        return (
            skewed_rows.withColumn(salt_col, pmod("_place", salt_col))
            .withColumn(other_salt_col, _explode_range(col(other_salt_col)))
            .drop("_place")
            .repartition(get_shuffle_partitions(rows), *salted_keys)
        )

    unskewed_df = _splittable_join(
        left.join(salt_grids, keys, "anti"), right.join(salt_grids, keys, "anti"), keys
    )
    skewed_df = salt_and_replicate(left, "_left", "_right").join(
        salt_and_replicate(right, "_right", "_left"), salted_keys
    )
    output_cols = [*left.columns, *(name for name in right.columns if name not in keys)]
    return union_by_name(unskewed_df, skewed_df).select(*output_cols)


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _splittable_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform an inner join whose skewed partitions AQE can split.

    AQE splits them only if no downstream operator relies on the join's partitioning. The keys are
    therefore projected as new expressions, which keeps every join in a chain splittable.
    """
    key_aliases = {key: f"_partner_{key}" for key in on}
    join_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    joined = left.join(right.withColumnsRenamed(key_aliases), join_conditions)
    coalesced_keys = {key: coalesce(key, alias) for key, alias in key_aliases.items()}
    return joined.withColumns(coalesced_keys).drop(*key_aliases.values())


def pairs_and_leftovers(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform a full outer join that returns a single set of key columns.

    Spark can neither broadcast nor split a full outer join, so a hot key or many null keys would
    land in one task. Large inputs are materialized once, and the result is the union of three
    splittable joins: an inner join and an anti join for each side.
    """
    keys = list(on)
    is_small = fits_one_task(left) and fits_one_task(right)
    right = materialize(right)
    if is_small and not _has_high_fanout_key(right, keys):
        return left.join(right, keys, "full")
    left = materialize(left)
    unmatched_dfs = [_anti_join(left, right, keys), _anti_join(right, left, keys)]
    return union_by_name(_grid_salted_join(left, right, keys), *unmatched_dfs).select(
        *keys, *(name for name in (*left.columns, *right.columns) if name not in keys)
    )


def _anti_join(rows: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    other_keys = other.select(*keys).distinct().withColumn("_taken", lit(True))
    return (
        lookup_join(rows, other_keys, keys).where(col("_taken").isNull()).drop("_taken")
    )
