"""Edit-distance similarity joins on lowercase strings, avoiding an all-pairs comparison.

A pattern is a string with wildcards, each replacing one character or inserted between two. Two
strings are within n edits if and only if they share a pattern with at most n wildcards: "ann" and
"anna" share "annX". Joining on patterns therefore yields only pairs within that distance.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    collect_list,
    concat,
    dense_rank,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    log2,
    map_from_entries,
    md5,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from dialtally.operators.aggregates import union_by_name
from dialtally.operators.joins import lookup_join
from dialtally.operators.sizing import get_shuffle_partitions
from dialtally.sources.scratch import materialize

# An uppercase wildcard cannot collide with lowercase input.
_WILDCARD = "X"
# For blocks up to this size, computing distances directly is cheaper than building an index.
LARGE_BLOCK_THRESHOLD = 1_000
MAX_INDEXED_LENGTH = 20
CANDIDATES_PER_TILE = 512


def _explode_wildcard_patterns(
    df: DataFrame, name: str, max_wildcards: int
) -> DataFrame:
    """Explode column ``name`` into one row per ``_pattern`` with up to ``max_wildcards`` wildcards."""
    pattern = col("_pattern")
    position = col("_place")
    # Even positions insert a wildcard, odd positions replace a character, and -1 is a no-op.
    prefix_length = shiftright(position, 1)
    suffix = substr(pattern, shiftright(position + 1, 1) + 1)
    wildcard_updates = {
        "_pattern": when(position < 0, pattern).otherwise(
            concat(F.left(pattern, prefix_length), lit(_WILDCARD), suffix)
        ),
        "_from": when(position < 0, position).otherwise(2 * prefix_length + 2),
    }
    patterns = df.withColumns({"_pattern": col(name), "_from": lit(-1)})
    for _ in range(max_wildcards):
        positions = explode(sequence("_from", 2 * F.length(pattern)))
        patterns = patterns.withColumn("_place", positions).withColumns(
            wildcard_updates
        )
    pattern_key = when(F.length(pattern) < 32, pattern).otherwise(md5(pattern))
    return patterns.select(*df.columns, pattern_key.alias("_pattern"))


def _join_variants(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join patterns or subsequences with a sort-merge join, which is distributed and can spill.

    Spark's size estimates ignore the rows added by explode. Without the hint, it broadcasts a side
    many times larger than the broadcast threshold, which every task then needs fully in memory.
    """
    return left.join(right.hint("merge"), keys)


def join_within_one_edit(
    left: DataFrame, right: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Return all distinct row pairs whose strings are within one edit, with their ``distance``.

    The distance is verified after the join, so the input may also contain uppercase characters.
    """
    left_patterns = _explode_wildcard_patterns(left, left_col, 1)
    right_patterns = _explode_wildcard_patterns(right, right_col, 1)
    pairs = (
        _join_variants(left_patterns, right_patterns, ["_pattern"])
        .drop("_pattern")
        .distinct()
    )
    return pairs.withColumn("distance", levenshtein(left_col, right_col)).where(
        "distance <= 1"
    )


def find_nearest_within_edits(
    probes: DataFrame, candidates: DataFrame, edits: int, count: int
) -> DataFrame:
    """Return a superset of each probe's ``count`` nearest candidates within ``edits`` edits.

    ``probes`` has ``probe``, ``probe_text`` and ``block``, and ``candidates`` has ``candidate``,
    ``candidate_text`` and ``block``. Only strings in the same block are compared. Returns
    ``probe``, ``candidate`` and ``distance``; ties are broken by ascending ``candidate``.

    Keeping only the first ``count`` candidates per pattern is lossless: their distance to a probe
    is at most the pattern's wildcard count, so they outrank any other that relies on that pattern.
    """
    keys = ["block", "_pattern"]
    top_candidates = (
        _explode_wildcard_patterns(candidates, "candidate_text", edits)
        .withColumn(
            "_rank", dense_rank().over(Window.partitionBy(*keys).orderBy("candidate"))
        )
        .where(col("_rank") <= count)
    )
    pairs = _join_variants(
        _explode_wildcard_patterns(probes, "probe_text", edits), top_candidates, keys
    )
    distance = levenshtein("probe_text", "candidate_text").alias("distance")
    return pairs.drop(*keys, "_rank").distinct().select("probe", "candidate", distance)


def find_unresolved_probes(
    probes: DataFrame, matches: DataFrame, count: int
) -> DataFrame:
    """Return probes with fewer than ``count`` matches, e.g. from ``find_nearest_within_edits``."""
    resolved = matches.groupBy("probe").count().where(col("count") >= count)
    return probes.join(resolved, "probe", "left_anti")


def find_nearest_in_block(
    probes: DataFrame,
    candidates: DataFrame,
    count: int,
    crowded: int = LARGE_BLOCK_THRESHOLD,
    tile_size: int = CANDIDATES_PER_TILE,
) -> DataFrame:
    """Find nearest candidates like ``find_nearest_within_edits``, but with no distance limit.

    Blocks with more than ``crowded`` candidates are searched with subsequence joins, increasing the
    edit distance by one until a probe has enough neighbours; per-probe cost does not grow with
    block size. A string of length n has 2^n subsequences, so if that exceeds its block's size it is
    compared by brute force instead, against only the lengths that could contain a nearer neighbour.
    """
    blocks = materialize(_plan_blocks(candidates, crowded, tile_size))
    probes = lookup_join(probes, blocks, ["block"])
    candidates = lookup_join(candidates, blocks, ["block"])
    max_indexed_length = blocks.agg(F.max("indexed")).first()[0]
    if max_indexed_length is None:
        unbounded_probes = probes.withColumn("reach", lit(None).cast("int"))
        return _find_nearest_per_tile(unbounded_probes, candidates, count)

    pending_probes = materialize(
        probes.where("length(probe_text) <= indexed").drop("tiles", "indexed")
    )
    indexed_candidates = candidates.where("length(candidate_text) <= indexed").drop(
        "tiles", "indexed"
    )
    indexed_candidates = materialize(indexed_candidates)
    matches = []
    for edits in range(1, max_indexed_length + 1):
        pairs = sharing_a_subsequence(pending_probes, indexed_candidates, edits, count)
        matches.append(materialize(pairs.where(col("distance") <= edits).distinct()))
        pending_probes = materialize(
            find_unresolved_probes(pending_probes, matches[-1], count)
        )
        if pending_probes.isEmpty():
            break
    indexed_matches = union_by_name(*matches).distinct()
    search_radii = indexed_matches.groupBy("probe").agg(
        when(F.count("*") >= count, F.max("distance")).alias("reach")
    )
    return union_by_name(
        indexed_matches,
        _find_nearest_per_tile(
            probes.join(search_radii, "probe", "left"), candidates, count
        ),
    )


def _plan_blocks(candidates: DataFrame, crowded: int, tile_size: int) -> DataFrame:
    """Return each block's number of ``tiles`` by length and maximum ``indexed`` length, if any."""
    block_size = F.sum("count")
    tile_counts = collect_list(struct("length", ceil(col("count") / tile_size)))
    max_indexed_length = when(
        block_size > crowded,
        least(floor(log2(block_size)) + 1, lit(MAX_INDEXED_LENGTH)),
    )
    length_counts = candidates.groupBy(
        "block", F.length("candidate_text").alias("length")
    ).count()
    return length_counts.groupBy("block").agg(
        map_from_entries(tile_counts).alias("tiles"),
        max_indexed_length.alias("indexed"),
    )


def _explode_deletion_variants(df: DataFrame, name: str, edits: int) -> DataFrame:
    """Explode column ``name`` into one ``_kept`` subsequence per set of up to ``edits`` deletions.

    ``_gaps`` is a bitmask of deleted positions, with a leading sentinel bit marking string length.
    """
    masks_expr = (
        f"sequence(shiftleft(1, length({name})), shiftleft(2, length({name})) - 1)"
    )
    subsequence_expr = f"array_join(filter(split({name}, ''), (letter, at) -> getbit(_gaps, at) = 0), '')"
    return (
        df.repartition(get_shuffle_partitions(df), name)
        .withColumn("_gaps", explode(expr(masks_expr)))
        .where(bit_count("_gaps") <= edits + 1)
        .withColumn("_kept", expr(subsequence_expr))
    )


def sharing_a_subsequence(
    probes: DataFrame, candidates: DataFrame, edits: int, count: int
) -> DataFrame:
    """Return scored pairs that include each probe's ``count`` nearest candidates within ``edits``.

    Such strings share a subsequence after at most ``edits`` deletions from each. Candidates with
    the same subsequence and deletion mask align equally well, so only the first ``count`` of them,
    ordered by ``candidate``, are compared.
    """
    variant_window = Window.partitionBy("block", "_kept", "_gaps").orderBy("candidate")
    top_candidates = (
        _explode_deletion_variants(candidates, "candidate_text", edits)
        .withColumn("_rank", dense_rank().over(variant_window))
        .where(col("_rank") <= count)
    )
    probe_variants = _explode_deletion_variants(probes, "probe_text", edits)
    pairs = _join_variants(probe_variants, top_candidates, ["block", "_kept"])
    distance = levenshtein("probe_text", "candidate_text").alias("distance")
    return pairs.select("probe", "candidate", distance)


def _find_nearest_per_tile(
    probes: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Hash same-length candidates into tiles and return each probe's ``count`` nearest per tile.

    Skips pairs already covered by the index and those whose length difference exceeds the probe's
    search radius (``reach``).
    """
    length = F.length("candidate_text")
    tile_keys = {
        "length": length,
        "tile": pmod(xxhash64("candidate"), col("tiles")[length]),
    }
    members = collect_list(struct("candidate", "candidate_text")).alias("members")
    tiles = candidates.withColumns(tile_keys).groupBy("block", *tile_keys).agg(members)
    probe_length = F.length("probe_text")
    is_pruned = (greatest("length", probe_length) <= col("indexed")) | (
        F.abs(col("length") - probe_length) > col("reach")
    )
    probe_tiles = (
        probes.select("*", explode("tiles").alias("length", "tile_count"))
        .where(~is_pruned.eqNullSafe(True))
        .withColumn("tile", explode(sequence(lit(0), col("tile_count") - 1)))
    )
    distances = transform(
        "members",
        lambda member: struct(
            levenshtein("probe_text", member["candidate_text"]).alias("distance"),
            member["candidate"].alias("candidate"),
        ),
    )
    return (
        probe_tiles.repartition(
            get_shuffle_partitions(probe_tiles), "block", *tile_keys
        )
        .join(tiles, ["block", *tile_keys], "left")
        .select("probe", inline(F.slice(sort_array(distances), 1, count)))
        .select("probe", "candidate", "distance")
    )
