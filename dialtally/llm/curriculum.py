"""Curriculum data mixing, with source weights that vary over training.

Training progresses from position 0 to 1. A source's *schedule* defines its weight at evenly spaced
knots, with linear interpolation between them. The schedule's integral sets the source's share of
the budget, and its cumulative integral is the demand: the word count required by each position.

Each source's documents are read in a deterministic random order, once per pass. A document is
positioned by inverting the demand curve at its midpoint word offset, and a range sort by position
interleaves the sources. Offsets are summed by range partition, so no task holds an entire source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    concat,
    count_if,
    element_at,
    forall,
    get,
    greatest,
    least,
    lit,
    posexplode,
    raise_error,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from dialtally.llm.corpus import (
    with_join_hint,
    packed,
    read_corpus_table,
    row_key,
    split_words,
    text_or_empty,
)
from dialtally.operators.joins import lookup_join
from dialtally.operators.ranking import with_row_number, with_rows_before
from dialtally.sources.scratch import materialize

BUDGET = 1.5
MAX_PASSES = 2
# Mean weights are 5, 2 and 1. The first schedule's share increases as training progresses.
SCHEDULES = ((3.5, 5.0, 6.5), (2.75, 2.0, 1.25), (1.75, 1.0, 0.25))


def assign_schedules(
    docs: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES
) -> DataFrame:
    """Assign a ``schedule`` to each ``source`` round-robin, in code point order with nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    schedule_array = lit(
        [[float(weight) for weight in schedule] for schedule in schedules]
    )
    schedule_index = ((col("place") - 1) % len(schedules)).cast("int")
    return sources.select(
        "source", get(schedule_array, schedule_index).alias("schedule")
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return the ``knots``, cumulative ``areas`` and mean ``weight`` per source key (``queue``).

    Areas use the trapezoidal rule with unit spacing between knots.
    """
    is_valid = forall("schedule", lambda weight: weight.between(0, 1e100))
    validated = when(is_valid & (size("schedule") > 0), col("schedule")).otherwise(
        raise_error("A schedule needs one or more weights, all finite and not negative")
    )
    knots = when(size("schedule") == 1, concat(validated, validated)).otherwise(
        validated
    )

    def integrate_to_knot(weight: Column, index: Column) -> Column:
        total = aggregate(
            F.slice("knots", 1, index + 1), lit(0.0), lambda acc, x: acc + x
        )
        return total - (get("knots", 0) + weight) / 2

    return (
        schedules.select(
            _source_join_key().alias("queue"),
            knots.cast("array<double>").alias("knots"),
        )
        .withColumn("areas", transform("knots", integrate_to_knot))
        .withColumn("weight", element_at("areas", -1) / (size("knots") - 1))
    )


def _source_join_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return struct("source")


def _with_targets(sources: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Add each source's ``target``: its weighted budget share, capped at ``max_passes`` passes.

    The excess from capped sources is redistributed by weight until no more sources hit their cap.
    """
    weight = col("weight")
    capacity = col("source_size") * float(max_passes)
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= capacity
        num_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * budget
            - zeroifnull(F.sum(when(is_capped, capacity))),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, capacity)
            )
        words_per_weight = max(remaining_words / uncapped_weight, words_per_weight)
        prev_num_capped = num_capped


def _schedule_position(words: Column) -> Column:
    """Return the position at which a source's piecewise quadratic demand reaches ``words``."""
    target_area = words / col("target") * element_at("areas", -1)
    knot_index = size(F.filter("areas", lambda area: area < target_area)) - 1
    remaining_area = target_area - get("areas", knot_index)
    weight = get("knots", knot_index)
    slope = get("knots", knot_index + 1) - weight
    interpolated_weight = sqrt(
        greatest(weight * weight + 2 * slope * remaining_area, lit(0.0))
    )
    fraction = least(
        try_divide(2 * remaining_area, weight + interpolated_weight), lit(1.0)
    )
    return (knot_index + fraction) / (size("knots") - 1)


def _build_plan(
    docs: DataFrame, schedules: DataFrame, budget: float, max_passes: int, seed: int
) -> DataFrame:
    if budget < 0 or max_passes < 1:
        raise ValueError("The budget must not be negative, and max_passes at least 1")
    word_count = size(split_words(text_or_empty())).cast("bigint")
    key = row_key("source", "text")
    doc_sizes = materialize(
        docs.select(
            key.alias("key"),
            _source_join_key().alias("queue"),
            word_count.alias("size"),
        )
    )
    sources = doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = sources.join(_integrate_schedules(schedules), "queue", "left").fillna(
        {"weight": 0.0}
    )
    targets = _with_targets(materialize(sources), budget, max_passes)

    hashed_docs = doc_sizes.withColumn("draw", xxhash64("key", lit(seed)))
    doc_offsets = with_rows_before(hashed_docs, ["queue"], ["draw", "key"], col("size"))
    midpoints = transform(
        sequence(lit(0), lit(max_passes - 1)),
        lambda pass_no: pass_no * col("source_size")
        + col("rows_before")
        + col("size") / 2,
    )
    within_target = F.filter(
        midpoints, lambda offset: (col("size") > 0) & (offset <= col("target"))
    )
    plan = lookup_join(doc_offsets, targets, ["queue"], origin=doc_sizes)
    return plan.withColumn("positions", transform(within_target, _schedule_position))


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = BUDGET,
    max_passes: int = MAX_PASSES,
    seed: int = 0,
) -> DataFrame:
    """Compute the training positions for each input row.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``positions``.

    ``schedules`` has one row per ``source`` with its ``schedule``; unlisted sources are excluded
    from the mix. ``budget`` is a multiple of the total word count. Documents are sampled whole, at
    most ``max_passes`` times, so a source deviates from its target by at most half a document.

    Null sources, null ids and duplicate rows are handled like any others. Null and empty texts have
    size 0 and no positions. Other columns are ignored, and empty input produces empty output.
    """
    return _build_plan(docs, schedules, budget, max_passes, seed).select(
        "key.doc_id", "queue.source", "size", "source_size", "target", "positions"
    )


def order_for_training(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = BUDGET,
    max_passes: int = MAX_PASSES,
    seed: int = 0,
) -> DataFrame:
    """Return one row per ``plan_curriculum`` position, sorted by position and then by id.

    Each row has the document's columns plus a zero-based ``pass_no`` and a ``position``, which
    overwrite input columns of the same names. Rows with the same id, source and text take their
    remaining columns from an arbitrary one of the duplicates.
    """
    plan = _build_plan(docs, schedules, budget, max_passes, seed)
    positions = materialize(
        plan.select("key", posexplode("positions").alias("pass_no", "position"))
    )
    keyed_docs = packed(docs.drop("pass_no", "position"), key=row_key("source", "text"))
    if (
        not positions.where("pass_no = 0")
        .groupBy("key")
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        keyed_docs = keyed_docs.dropDuplicates(["key"])
    scheduled_docs = keyed_docs.join(with_join_hint(positions), "key").select(
        "row.*", "pass_no", "position"
    )
    return scheduled_docs.orderBy("position", "doc_id")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, ordered by first training position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_usage = plan_curriculum(docs, assign_schedules(docs)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        "source",
        array_min("positions").alias("first_position"),
        array_max("positions").alias("last_position"),
    )
    return doc_usage.orderBy(asc_nulls_last("first_position"), "doc_id")
