"""Remove boilerplate lines, including lines with variable parts, using a log-template tree.

The tree follows He et al., "Drain: An Online Log Parsing Approach with Fixed Depth Tree" (2017).
Tokens containing a digit, ``@`` or ``//`` are masked. A line's token count and leading tokens
determine its *leaf*, and every remaining token is a *field*, regardless of line length.

Drain merges a leaf's lines sequentially, which is order-dependent and confines each leaf to one
task. This module uses field frequencies instead: each line keeps as constants the fields that are
most frequent in its leaf, enough to cover ``similarity`` of its tokens, and the rest become
variables. Lines share a template if their leaf and constants match, as identical lines always do.
Frequencies are counted within one task for small leaves and across tasks for large ones, with the
same result. Counting shuffles only hashes.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_size,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from dialtally.llm.batches import make_text_udf
from dialtally.llm.corpus import (
    WHITESPACE_CHARS,
    min_row_key,
    with_join_hint,
    packed,
    read_corpus_table,
    row_key,
)
from dialtally.llm.near_duplicates import (
    SIMILARITY,
    filter_similar_pairs,
    tokenize_lowercase,
)
from dialtally.llm.words import (
    WHITESPACE_TABLE,
    TokenizedTexts,
    hash_with_labels,
    positions_within_groups,
)
from dialtally.operators.columns import with_column_evaluated_once
from dialtally.operators.sizing import get_shuffle_partitions
from dialtally.sources.scratch import materialize

# Leaves above either limit (lines or tokens) have their field frequencies counted across tasks.
CROWDED_LINES = 1024
LARGE_LEAF_TOKENS = 2**18
# Hash bins in a text's word histogram, which is used to skip aligning most unrelated texts.
_PROFILE_BINS = 128

_PROFILE_SCHEMA = "struct<words: int, bins: array<tinyint>>"
_LINES_SCHEMA = """array<struct<
    line_no: int, tokens: int, leaf: bigint, shape: bigint, fields: array<int>, fixed: int
>>"""


class TemplateTreeConfig(NamedTuple):
    """Tree settings: leading tokens per path, constant fraction per line and recurrence threshold.

    A template recurs if it appears in at least ``min_texts`` distinct texts. There is no minimum
    length, because a shared passage may span many short lines.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_texts: int = 2


def _mask_tokens(
    words: TokenizedTexts, line_offsets: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return token hashes, 0 if masked. Lines of only maskable tokens are data, so stay unmasked."""
    data = np.frombuffer(words.data, np.uint8)
    is_slash = data == ord("/")
    triggers_mask = (
        (data - np.uint8(ord("0")) < 10)
        | (data == ord("@"))
        | is_slash & np.roll(is_slash, 1)
    )
    masked = np.zeros(len(words.starts), bool)
    masked[
        np.searchsorted(words.starts, np.flatnonzero(triggers_mask), "right") - 1
    ] = True
    masked &= np.repeat(~np.logical_and.reduceat(masked, line_offsets), sizes)
    return np.where(masked, np.uint64(0), words.hashes)


def _parse_lines(texts: pa.Array, tree: TemplateTreeConfig) -> pa.Array:
    """Parse the non-blank lines of each text.

    Each line has hashes of its ``leaf``, its ``fields`` and the whole masked line (``shape``), plus
    the number of fields to keep as constants (``fixed``).
    """
    words = TokenizedTexts(texts, WHITESPACE_TABLE)
    line_starts = np.flatnonzero(np.frombuffer(words.raw, np.uint8) == ord("\n")) + 1
    word_bounds = np.searchsorted(words.starts, line_starts)
    lines = np.flatnonzero(np.diff(word_bounds))
    line_offsets = word_bounds[lines]
    sizes = np.diff(word_bounds)[lines]
    tokens = _mask_tokens(words, line_offsets, sizes)
    positions = positions_within_groups(sizes)
    positional_hashes = hash_with_labels(tokens, positions + 1)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(positional_hashes)])

    n_leading = np.minimum(sizes, tree.leading_tokens)
    fields = tokens[positions >= tree.leading_tokens].astype(np.int32)
    n_fields = sizes - n_leading
    n_fixed = tree.similarity * sizes - n_leading

    first_lines = np.searchsorted(line_starts, words.text_starts)
    text_bounds = np.searchsorted(lines, first_lines)
    columns = {
        "line_no": (lines - np.repeat(first_lines[:-1], np.diff(text_bounds))).astype(
            np.int32
        ),
        "tokens": sizes.astype(np.int32),
        "leaf": hash_with_labels(
            prefix_sums[line_offsets + n_leading] - prefix_sums[line_offsets], sizes
        ).view(np.int64),
        "shape": (prefix_sums[line_offsets + sizes] - prefix_sums[line_offsets]).view(
            np.int64
        ),
        "fields": pa.ListArray.from_arrays(np.append(0, np.cumsum(n_fields)), fields),
        "fixed": np.ceil(n_fixed - 1e-9).clip(min=1).astype(np.int32),
    }
    return pa.ListArray.from_arrays(
        text_bounds, pa.record_batch(columns).to_struct_array()
    )


def _assign_templates(leaves: pa.Array) -> pa.Array:
    """Assign a ``template`` to each distinct ``shape`` in a leaf, keeping only shared templates."""
    shapes = leaves.flatten()
    leaf, shape, n_fixed = (
        shapes.field(name).to_numpy() for name in ("leaf", "shape", "fixed")
    )
    sizes = shapes.field("fields").value_lengths().to_numpy()
    shape_idx = np.repeat(np.arange(len(shapes)), sizes)
    field_idx = positions_within_groups(sizes)
    values = shapes.field("fields").flatten().to_numpy()
    fields = hash_with_labels(
        hash_with_labels(leaf.view(np.uint64)[shape_idx], field_idx), values
    )
    frequency_order = np.argsort(
        shape_idx * len(shapes) - _count_occurrences(fields), kind="stable"
    )
    constants = np.where(
        field_idx < n_fixed[shape_idx], fields[frequency_order], np.uint64(0)
    )
    templates = np.add.reduceat(constants, np.cumsum(sizes) - sizes).view(np.int64)
    shared_idx = np.flatnonzero(_count_occurrences(templates) > 1)
    bounds = np.searchsorted(
        shared_idx, np.append(0, np.cumsum(leaves.value_lengths()))
    )
    assignments = pa.StructArray.from_arrays(
        [shape[shared_idx], templates[shared_idx]], ["shape", "template"]
    )
    return pa.ListArray.from_arrays(bounds, assignments)


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def _assign_templates_local(shapes: DataFrame) -> DataFrame:
    assign_templates_udf = arrow_udf(
        _assign_templates, "array<struct<shape: bigint, template: bigint>>"
    )
    partitioned = shapes.repartition(get_shuffle_partitions(shapes), "leaf").distinct()
    leaves = partitioned.groupBy("leaf").agg(
        collect_list(struct(*shapes.columns)).alias("shapes")
    )
    return leaves.select(inline(assign_templates_udf("shapes")))


def _assign_templates_distributed(shapes: DataFrame) -> DataFrame:
    shapes = materialize(shapes.distinct())
    fields = shapes.select("*", posexplode("fields").alias("slot", "value")).select(
        "shape", "fixed", "slot", xxhash64("leaf", "slot", "value").alias("field")
    )
    field_counts = materialize(fields.groupBy("field").count().where("count > 1"))
    fields_by_frequency = sort_array(
        collect_list(struct(-col("count"), "slot", "field"))
    )
    constants = sort_array(F.slice(col("shared.field"), 1, col("fixed")))
    return (
        fields.join(with_join_hint(field_counts), "field")
        .groupBy("shape", "fixed")
        .agg(fields_by_frequency.alias("shared"))
        .where(size("shared") >= col("fixed"))
        .select("shape", xxhash64(constants).alias("template"))
    )


def _generalize_shapes(lines: DataFrame) -> DataFrame:
    """Return the ``template`` of each ``shape`` that shares enough fields within its leaf."""
    is_large = (count("*") > CROWDED_LINES) | (F.sum("tokens") > LARGE_LEAF_TOKENS)
    leaves = lines.groupBy("leaf").agg(
        (F.min("shape") < F.max("shape")).alias("varied"), is_large.alias("crowded")
    )
    multi_shape_leaves = materialize(leaves.where("varied"))
    shapes = lines.select("leaf", "shape", "fields", "fixed")
    small_leaf_shapes, large_leaf_shapes = (
        shapes.join(with_join_hint(multi_shape_leaves.where(condition)), "leaf", "semi")
        for condition in ("NOT crowded", "crowded")
    )
    return materialize(
        _assign_templates_local(small_leaf_shapes).union(
            _assign_templates_distributed(large_leaf_shapes)
        )
    )


def _filter_recurring_lines(lines: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Return the ``key``, ``line_no`` and ``template`` of each line whose template recurs."""
    templated = materialize(
        lines.join(with_join_hint(_generalize_shapes(lines)), "shape", "left").select(
            "key", "line_no", coalesce("template", "shape").alias("template")
        )
    )
    text_counts = templated.groupBy("template").agg(
        count_distinct("key.content").alias("n")
    )
    recurring = materialize(
        text_counts.where(col("n") >= tree.min_texts).select("template")
    )
    return templated.join(with_join_hint(recurring), "template")


def _build_word_profiles(texts: pa.Array) -> pa.Array:
    """Return each text's word count (``words``) and hash histogram (``bins``, capped at 127)."""
    words = tokenize_lowercase(texts)
    lengths = np.diff(words.bounds)
    bounds = np.arange(len(texts) + 1) * _PROFILE_BINS
    flat_indices = (
        np.repeat(bounds[:-1], lengths) + words.hashes.view(np.int64) % _PROFILE_BINS
    )
    counts = (
        np.bincount(flat_indices, minlength=bounds[-1]).clip(max=127).astype(np.int8)
    )
    bins = pa.ListArray.from_arrays(bounds, counts)
    return pa.StructArray.from_arrays(
        [lengths.astype(np.int32), bins], ["words", "bins"]
    )


def _may_be_near_duplicates(left: Column, right: Column) -> Column:
    """Prefilter on an edit distance lower bound: each surplus word in a bin needs one edit."""
    max_edits = ceil(greatest(left["words"], right["words"]) * (1 - SIMILARITY))
    length_diff = F.abs(left["words"] - right["words"])
    bin_diffs = zip_with(left["bins"], right["bins"], lambda a, b: F.abs(a - b))
    return (length_diff <= max_edits) & (
        aggregate(bin_diffs, length_diff, lambda acc, x: acc + x) <= 2 * max_edits
    )


def _filter_near_duplicate_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Keep the pairs of text hashes (``node``, ``target``) whose texts are near duplicates."""
    candidate_nodes = materialize(
        pairs.select("node").union(pairs.select("target")).distinct()
    )
    texts = docs.select(row_key("text")["content"].alias("node"), "text")
    texts = materialize(
        texts.join(with_join_hint(candidate_nodes), "node", "semi").distinct()
    )
    return materialize(filter_similar_pairs(pairs, texts, SIMILARITY))


def _exclude_first_document_and_duplicates(
    recurring: DataFrame, profiles: DataFrame, docs: DataFrame
) -> DataFrame:
    """Return recurring lines, except those in their template's first document or its duplicates."""
    first_docs = (
        recurring.groupBy("template")
        .agg(min_row_key().alias("key"))
        .join(profiles, "key")
    )
    first_docs = first_docs.selectExpr(
        "template", "key.content AS target", "profile AS first"
    )
    with_first_doc = recurring.join(profiles, "key").join(
        with_join_hint(materialize(first_docs.distinct())), "template"
    )
    is_candidate = _may_be_near_duplicates(col("profile"), col("first")).alias(
        "doubtful"
    )
    other_lines = with_first_doc.withColumn("node", col("key.content")).where(
        "node != target"
    )
    other_lines = materialize(
        other_lines.select("key", "line_no", "node", "target", is_candidate)
    )
    duplicate_pairs = _filter_near_duplicate_pairs(
        other_lines.where("doubtful").select("node", "target").distinct(), docs
    )
    return other_lines.join(with_join_hint(duplicate_pairs), ["node", "target"], "anti")


def _with_dropped_lines(
    docs: DataFrame, tree: TemplateTreeConfig, keep_first: bool
) -> DataFrame:
    """Return each ``row`` with its remaining ``text`` and the line numbers in ``dropped_lines``."""
    parse_udf = make_text_udf(lambda: partial(_parse_lines, tree=tree), _LINES_SCHEMA)
    columns = [row_key("text").alias("key"), parse_udf("text").alias("lines")]
    if keep_first:
        columns.append(
            make_text_udf(lambda: _build_word_profiles, _PROFILE_SCHEMA)("text").alias(
                "profile"
            )
        )
    parsed = materialize(docs.select(*columns))
    lines_to_drop = _filter_recurring_lines(parsed.select("key", inline("lines")), tree)
    if keep_first:
        lines_to_drop = _exclude_first_document_and_duplicates(
            materialize(lines_to_drop), parsed.drop("lines"), docs
        )
    dropped_by_key = lines_to_drop.groupBy("key").agg(
        sort_array(collect_set("line_no")).alias("dropped")
    )
    rows = packed(docs, key=row_key("text")).join(
        with_join_hint(materialize(dropped_by_key)), "key", "left"
    )
    rows = rows.withColumn(
        "lines", when(isnotnull("dropped"), split("row.text", r"\n"))
    )
    return rows.select(
        "row",
        coalesce(_remaining_text(), "row.text").alias("text"),
        coalesce("dropped", array()).alias("dropped_lines"),
    )


def _remaining_text() -> Column:
    remaining_line_nos = array_except(
        sequence(lit(0), array_size("lines") - 1), "dropped"
    )
    return array_join(
        transform(remaining_line_nos, lambda line_no: get("lines", line_no)), "\n"
    )


def find_recurring_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = False,
) -> DataFrame:
    """Return ``doc_id``, the remaining ``text`` and ``dropped_lines`` for every input row.

    Lines are numbered from 0 and dropped if their template recurs. Exact duplicates count as one
    text, but each gets an output row. With ``keep_first``, a line is kept in the document with the
    lowest id (nulls last) and in that document's duplicates with an edit similarity of at least
    ``SIMILARITY``, so they stay intact for near-duplicate removal. Lines and texts are never
    truncated, and ties in field frequency go to the earlier field. Blank lines and null or empty
    texts are unchanged. Other columns are ignored, and empty input gives empty output.
    """
    return _with_dropped_lines(docs, tree, keep_first).select(
        "row.doc_id", "text", "dropped_lines"
    )


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove the lines found by ``find_recurring_lines`` from each text, keeping all columns.

    Rows left without any words by the removal are dropped.
    """
    cleaned = with_column_evaluated_once(
        _with_dropped_lines(docs, tree, keep_first), "left", col("text")
    )
    retained = cleaned.where(
        (size("dropped_lines") == 0) | col("left").rlike(f"[^{WHITESPACE_CHARS}]")
    )
    updated_row = col("row").withField("text", col("left"))
    return retained.withColumn("row", updated_row).select("row.*")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines whose templates recur across the corpus."""
    cleaned = find_recurring_lines(read_corpus_table(spark, data_dir, "documents"))
    n_dropped = size("dropped_lines").cast("bigint")
    return cleaned.select("doc_id", "text", n_dropped.alias("n_dropped_lines"))
