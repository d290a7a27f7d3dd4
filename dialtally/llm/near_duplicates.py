"""Group near-duplicate documents into classes using Order MinHash and banded alignment.

Two texts are connected by an edge if they share a sketch and their word-level edit distance is at
most ``1 - similarity`` times the longer text's length. Case and ASCII punctuation are ignored.
A class is a connected component of this graph. Buckets of texts that share a sketch are never
capped or expanded into all pairs:

1. Exact duplicates are collapsed into one node before any sketch is shuffled.
2. Each node is aligned with a single candidate, the leader it shares the most buckets with. This
   connects a group of near duplicates of any size with one alignment per member.
3. Buckets that still span several classes are split into tiles of bounded size, in which the
   largest class is never compared with itself. An edit distance lower bound prunes most pairs, the
   rest are aligned unless already in the same class, and only edges that merge classes are emitted.

Step 3 is exact, so its cost is quadratic in the number of *unrelated* texts in a bucket. These
occur when one passage makes up much of many texts, so recurring lines are best removed first.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    octet_length,
    struct,
    unhex,
)

from dialtally.llm.alignment import banded_distances, is_within_edit_distance
from dialtally.llm.batches import make_text_udf
from dialtally.llm.corpus import (
    min_row_key,
    with_join_hint,
    packed,
    read_corpus_table,
    row_key,
    text_or_empty,
)
from dialtally.llm.order_minhash import Sketcher, SketchConfig
from dialtally.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from dialtally.operators.graphs import connected_components, resolve_chains
from dialtally.operators.sizing import get_shuffle_partitions
from dialtally.sources.scratch import materialize

SIMILARITY = 0.8
# Approximate block size in texts, or in KiB for long texts. A tile compares two blocks of a bucket.
TEXTS_PER_BLOCK = 1024
BINS_PER_WORD = 6
# Minimum candidate count and maximum word count for aligning a text with all candidates in a batch.
MANY_CANDIDATES_THRESHOLD = 12
SHORT_TEXT_LENGTH = 1000


def tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.utf8_lower(texts), ALPHANUMERIC_TABLE)


def _max_edit_distance(longer_length, similarity: float):
    return np.floor(longer_length * (1 - similarity) + 1e-6).astype(np.int64)


def _compute_sketches(docs: DataFrame, sketch_config: SketchConfig) -> DataFrame:
    """Return each row's ``key``, a unique ``row_no``, and its text's ``digest`` and ``sketches``."""
    sketcher = Sketcher(sketch_config)

    def sketch_batch(texts: pa.Array) -> list[np.ndarray]:
        return list(map(sketcher, tokenize_lowercase(texts).by_text()))

    # Materialize immediately so that row numbers are stable across downstream reads.
    return materialize(
        docs.select(
            row_key("text").alias("key"),
            unhex(md5(text_or_empty())).alias("digest"),
            make_text_udf(lambda: sketch_batch, "array<bigint>")(text_or_empty()).alias(
                "sketches"
            ),
        ).withColumn("row_no", monotonically_increasing_id())
    )


def _find_shared_buckets(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return a row per ``node`` in each multi-node ``bucket``; ``leader`` is its lowest node."""
    deduplicated = rows.join(
        with_join_hint(nodes.select(col("node").alias("row_no"))), "row_no", "semi"
    )
    entries = deduplicated.select(
        explode("sketches").alias("bucket"), col("row_no").alias("node")
    )
    node_ranges = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    shared_buckets = materialize(node_ranges.where("leader < last").drop("last"))
    return materialize(entries.join(with_join_hint(shared_buckets), "bucket"))


def _get_candidate_texts(
    members: DataFrame, nodes: DataFrame, docs: DataFrame
) -> DataFrame:
    """Look up the ``text`` of each ``node`` in a shared bucket. This is the only join on all texts."""
    candidates = nodes.join(members.select("node").distinct(), "node").select(
        "key", "node"
    )
    texts = docs.select(row_key("text").alias("key"), "text")
    candidate_texts = (
        texts.join(with_join_hint(materialize(candidates)), "key")
        .select("node", "text")
        .distinct()
    )
    weight = greatest(octet_length("text") / 1024, lit(1))
    return materialize(candidate_texts.withColumn("weight", weight))


def filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: float
) -> DataFrame:
    """Keep the (``node``, ``target``) pairs whose texts meet the similarity threshold."""

    def is_similar(left: pa.Scalar, right: pa.Scalar) -> bool:
        a, b = (
            text.as_py().encode().translate(ALPHANUMERIC_TABLE).split()
            for text in (left, right)
        )
        return is_within_edit_distance(
            a, b, int(_max_edit_distance(max(len(a), len(b)), similarity))
        )

    @arrow_udf("boolean")
    def are_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(is_similar, pc.utf8_lower(left), pc.utf8_lower(right)), pa.bool_()
        )

    targets = texts.selectExpr("node AS target", "text AS target_text")
    text_pairs = pairs.join(texts, "node").join(targets, "target")
    return text_pairs.where(are_similar("text", "target_text")).select("node", "target")


def _select_best_leaders(members: DataFrame) -> DataFrame:
    """Select each ``node``'s most frequent bucket leader, other than itself, as its ``target``."""
    leader_counts = (
        members.where("node != leader")
        .repartition("node")
        .groupBy("node", "leader")
        .count()
    )
    best_leader = max_by("leader", struct("count", -col("leader")))
    return leader_counts.groupBy("node").agg(best_leader.alias("target"))


def _with_root(df: DataFrame, roots: DataFrame, node_col: str) -> DataFrame:
    """Set ``root`` to the root of the node in ``node_col``, defaulting to the node itself."""
    joined = df.join(with_join_hint(roots.toDF(node_col, "found")), node_col, "left")
    return joined.withColumn("root", coalesce("found", node_col)).drop("found")


def _build_unresolved_tiles(
    members: DataFrame, roots: DataFrame, texts: DataFrame, block_texts: int
) -> DataFrame:
    """Replicate each text in a multi-class bucket once per block that it is compared with."""
    classes = materialize(_with_root(texts.select("node", "weight"), roots, "node"))
    members_with_root = members.join(with_join_hint(classes), "node")
    class_weights = members_with_root.groupBy("bucket", "root").agg(
        (F.sum("weight") / block_texts).alias("share")
    )
    bucket_stats = class_weights.groupBy("bucket").agg(
        count("*").alias("classes"),
        max_by("root", "share").alias("main"),
        ceil(F.max("share")).alias("main_blocks"),
        ceil(F.sum("share") - F.max("share")).alias("other_blocks"),
    )
    main_block_expr = "other_blocks + pmod(xxhash64(node), main_blocks)"
    block_count_expr = "other_blocks + if(root = main, 0, main_blocks)"
    return (
        members_with_root.join(
            with_join_hint(materialize(bucket_stats.where("classes > 1"))), "bucket"
        )
        .join(texts.select("node", "text"), "node")
        .selectExpr(
            "bucket",
            "root",
            "text",
            f"if(root = main, {main_block_expr}, pmod(xxhash64(node), other_blocks)) AS block",
            f"explode(sequence(0L, {block_count_expr} - 1)) AS facing",
        )
    )


def _build_word_histograms(words: TokenizedTexts) -> np.ndarray:
    """Count each text's words per hash bin, capping the counts at 255."""
    lengths = np.diff(words.bounds)
    n_bins = BINS_PER_WORD * len(words.hashes) // len(lengths)
    flat_indices = (
        np.repeat(np.arange(len(lengths)) * n_bins, lengths)
        + words.hashes.view(np.int64) % n_bins
    )
    histograms = np.zeros((len(lengths), n_bins), np.uint8)
    nonzero_indices, counts = np.unique(flat_indices, return_counts=True)
    histograms.ravel()[nonzero_indices] = np.minimum(counts, 255)
    return histograms


def _find_tile_edges(
    tile: pa.Table, similarity: float, sketcher: Sketcher
) -> Iterator[dict[str, int]]:
    """Yield edges that merge the classes of a tile's similar texts, always fewer than its texts."""
    roots, blocks = (tile[name].to_numpy().copy() for name in ("root", "block"))
    if (roots == roots[0]).all():
        return
    tokenized = tokenize_lowercase(tile["text"].combine_chunks())
    bucket = tile["bucket"][0].as_py()
    words = tokenized.by_text()
    lengths = np.diff(tokenized.bounds)
    histograms = _build_word_histograms(tokenized)
    edit_limits = _max_edit_distance(lengths, similarity)
    totals = histograms.sum(axis=1, dtype=np.int64)
    get_sketches = cache(lambda i: sketcher(words[i]))
    is_pending = blocks == blocks.max()
    for i in np.flatnonzero(blocks == blocks.min()).tolist():
        is_pending[i], max_edits = False, np.maximum(edit_limits, edit_limits[i])
        is_candidate = (
            is_pending & (roots != roots[i]) & (abs(lengths - lengths[i]) <= max_edits)
        )
        candidates = np.flatnonzero(is_candidate)
        # Edit distance lower bound: each surplus word in a hash bin needs one edit.
        overlap = np.minimum(histograms[candidates], histograms[i]).sum(
            axis=1, dtype=np.uint32
        )
        candidates = candidates[
            np.maximum(totals[candidates], totals[i]) - overlap <= max_edits[candidates]
        ]
        if not len(candidates):
            continue
        # Align pairs that share several buckets only in the first one.
        first_shared = (
            list(map(get_sketches, candidates.tolist())) == get_sketches(i)
        ).argmax(axis=1)
        candidates = candidates[get_sketches(i)[first_shared] == bucket]
        if (
            len(candidates) >= MANY_CANDIDATES_THRESHOLD
            and lengths[i] <= SHORT_TEXT_LENGTH
        ):
            # Truncated hashes are faster to compare, and collisions can only lower the distance.
            query_words, *candidate_words = (
                words[idx].astype(np.uint16) for idx in (i, *candidates)
            )
            candidates = candidates[
                banded_distances(
                    query_words, candidate_words, int(max(max_edits[candidates]))
                )
                <= max_edits[candidates]
            ]
        for j in candidates:
            if roots[j] == roots[i]:
                continue
            if is_within_edit_distance(
                words[i].tolist(), words[j].tolist(), int(max_edits[j])
            ):
                yield {"node": roots[i], "target": roots[j]}
                roots[roots == roots[i]] = roots[j]


def _find_remaining_edges(
    tiles: DataFrame, similarity: float, sketch_config: SketchConfig
) -> DataFrame:
    sketcher = Sketcher(sketch_config)
    edge_schema = pa.schema({"node": pa.int64(), "target": pa.int64()})

    def find_edges(tile: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_find_tile_edges(tile, similarity, sketcher)), edge_schema
        )

    tile_keys = {"low": least("block", "facing"), "high": greatest("block", "facing")}
    partitioned = tiles.withColumns(tile_keys).repartition(
        get_shuffle_partitions(tiles), "bucket", *tile_keys
    )
    return partitioned.groupBy("bucket", *tile_keys).applyInArrow(
        find_edges, "node bigint, target bigint"
    )


def _classify_rows(
    docs: DataFrame, similarity: float, sketch_config: SketchConfig, block_texts: int
) -> DataFrame:
    """Return each row's ``key``, the key of the ``first`` row in its class, and ``class_size``."""
    if not 0 < similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1")
    rows = _compute_sketches(docs, sketch_config)
    nodes = materialize(
        rows.groupBy("digest").agg(
            F.min("row_no").alias("node"),
            min_row_key().alias("key"),
            count("*").alias("copies"),
        )
    )
    members = _find_shared_buckets(rows, nodes)
    texts = _get_candidate_texts(members, nodes, docs)

    leader_edges = filter_similar_pairs(
        _select_best_leaders(members), texts, similarity
    )
    roots = resolve_chains(leader_edges).select("node", "target")
    tiles = _build_unresolved_tiles(members, roots, texts, block_texts)
    components = connected_components(
        _find_remaining_edges(tiles, similarity, sketch_config)
    )

    nodes_with_root = materialize(
        _with_root(_with_root(nodes, roots, "node"), components, "root")
    )
    class_size = F.sum("copies").alias("class_size")
    classes = (
        nodes_with_root.groupBy("root")
        .agg(min_row_key().alias("first"), class_size)
        .where("class_size > 1")
    )
    class_by_digest = nodes_with_root.select("digest", "root").join(
        with_join_hint(materialize(classes)), "root"
    )
    return rows.join(
        with_join_hint(materialize(class_by_digest)), "digest", "left"
    ).select(
        "key",
        coalesce("first", "key").alias("first"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def classify_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    sketch_config: SketchConfig = SketchConfig(),
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (lowest id in its class) and ``class_size`` in rows.

    Texts are sketched and aligned without truncation. Null text is treated as empty, and a text
    without words matches only its exact duplicates. Repeated rows count as duplicates. ``class_id``
    is null only if every id in the class is null. Other columns are ignored, and empty input gives
    empty output. ``block_texts`` does not affect the result.
    """
    classified = _classify_rows(docs, similarity, sketch_config, block_texts)
    return classified.select(
        "key.doc_id", col("first.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    sketch_config: SketchConfig = SketchConfig(),
) -> DataFrame:
    """Deduplicate to one row per ``classify_near_duplicates`` class, keeping all columns.

    The row with the lowest id is kept. Ties on both id and text are broken arbitrarily.
    """
    classified = _classify_rows(docs, similarity, sketch_config, TEXTS_PER_BLOCK)
    duplicates = classified.where("class_size > 1").selectExpr(
        "key", "key = first AS stays"
    )
    key_counts = duplicates.groupBy("key", "stays").count()
    duplicate_keys = materialize(key_counts.where("NOT stays OR count > 1"))
    rows = packed(docs, key=row_key("text"))
    unique_rows = rows.join(with_join_hint(duplicate_keys), "key", "anti").select(
        "row.*"
    )
    tied_keys = duplicate_keys.where("stays")
    if tied_keys.isEmpty():
        return unique_rows
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    tied_rows = rows.join(with_join_hint(tied_keys), "key", "semi").withColumn(
        "place", row_number
    )
    return unique_rows.union(tied_rows.where("place = 1").select("row.*"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document in the corpus to its class of exact and near duplicates."""
    return classify_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
