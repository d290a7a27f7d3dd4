"""Detect benchmark passages in documents to keep test data out of the training set.

Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. Each benchmark
item is split into sliding windows (n-grams) of ``WINDOW_WORDS`` words; a shorter item is a single
window. Items are broadcast, so documents are searched without a shuffle. A benchmark too large for
one task is sharded, and each additional shard costs another scan of the documents.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    get,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from dialtally.llm.batches import make_text_udf
from dialtally.llm.corpus import (
    with_join_hint,
    packed,
    read_corpus_table,
    row_key,
    text_or_empty,
)
from dialtally.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    positions_within_groups,
)
from dialtally.llm.wu_manber import WindowSearch
from dialtally.operators.aggregates import union_by_name
from dialtally.operators.columns import with_column_evaluated_once
from dialtally.sources.scratch import materialize

WINDOW_WORDS = 10
# Bytes of item text per broadcast. A task's lookup tables use about twelve times as much memory.
SHARD_BYTES = 16 * 2**20

_FINDING_SCHEMA = (
    "struct<n_words: bigint, hit_words: array<int>, item_ids: array<string>>"
)


class _BenchmarkMatcher:
    """Runs one Wu-Manber search per window length, so short items do not limit the others' shifts."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        self._item_ids = items["item_id"].combine_chunks()
        words = TokenizedTexts(items["text"].combine_chunks(), ALPHANUMERIC_TABLE)
        offsets = words.bounds[:-1]
        sizes = np.diff(words.bounds)
        lengths = np.minimum(sizes, window_words)
        self._searches = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            n_windows = sizes[lengths == length] - length + 1
            starts = np.repeat(
                offsets[lengths == length], n_windows
            ) + positions_within_groups(n_windows)
            self._searches.append(WindowSearch(words, starts, length))

    def __call__(self, texts: pa.Array) -> list[tuple]:
        words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        hits = defaultdict(set)
        matches_by_text = defaultdict(dict)
        for search in self._searches:
            for text_index, position, window, items in search.occurrences(words):
                hits[text_index].update(range(position, position + search.length))
                matches_by_text[text_index][window] = items
        results = [(n_words, [], []) for n_words in np.diff(words.bounds).tolist()]
        for text_index, items_by_window in matches_by_text.items():
            items = set().union(*items_by_window.values())
            item_ids = {self._item_ids[item].as_py() for item in items} - {None}
            results[text_index] = (
                results[text_index][0],
                sorted(hits[text_index]),
                sorted(item_ids),
            )
        return results


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    items = benchmark.select(col("item_id").cast("string"), "text").where(
        "text IS NOT NULL"
    )
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(",", "item_id", "text")))
    ).first()[0]
    n_shards = math.ceil((total_bytes or 1) / shard_bytes)
    shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
    return [items.where(shard_id == i).distinct() for i in range(n_shards)]


def _search_shard(docs: DataFrame, shard: DataFrame, window_words: int) -> DataFrame:
    """Return each ``row`` with its ``key`` and its matches against one benchmark shard."""
    items = docs.sparkSession.sparkContext.broadcast(shard.toArrow())
    search_udf = make_text_udf(
        lambda: _BenchmarkMatcher(items.value, window_words), _FINDING_SCHEMA
    )
    rows = packed(docs, key=row_key("text"), result=search_udf(text_or_empty()))
    return with_column_evaluated_once(rows, "found", col("result")).select(
        "row", "key", "found.*"
    )


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, window_words: int, shard_bytes: int
) -> DataFrame:
    first_shard, *other_shards = _shard_benchmark(benchmark, shard_bytes)
    results = _search_shard(docs, first_shard, window_words)
    if not other_shards:
        return results
    array_columns = ("hit_words", "item_ids")
    shard_hits = [
        materialize(
            _search_shard(docs, shard, window_words)
            .where("size(hit_words) > 0")
            .drop("row")
        )
        for shard in other_shards
    ]
    extra_hits = (
        union_by_name(*shard_hits)
        .groupBy("key")
        .agg(collect_set(struct(*array_columns)).alias("more"))
    )

    def merge_arrays(name: str) -> Column:
        return sort_array(array_union(name, flatten(col("more")[name])))

    joined = results.join(with_join_hint(extra_hits), "key", "left")
    return joined.withColumns(
        {name: coalesce(merge_arrays(name), name) for name in array_columns}
    )


def _consecutive_ranges(positions: str) -> Column:
    """Collapse consecutive integers in a sorted array column into ``[start, end)`` ranges."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda x, i: ~get(positions, i + step).eqNullSafe(x + step)
        )

    return zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Match every row, including duplicates, against a benchmark with ``item_id`` and ``text``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by a matching window),
    their ``spans`` as zero-based word offsets, and the distinct ``item_ids`` as sorted strings.
    Texts are never truncated; a null or empty text or item has no words. An item with a null id
    produces hits but is omitted from ``item_ids``. Other columns are ignored. Empty ``docs`` returns
    no rows, and an empty benchmark produces no hits. ``shard_bytes`` does not affect the result.
    """
    return _search_benchmark(docs, benchmark, window_words, shard_bytes).select(
        "row.doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        _consecutive_ranges("hit_words").alias("spans"),
        "item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop rows containing a benchmark window. Preserves null texts, duplicates and all columns."""
    results = _search_benchmark(docs, benchmark, window_words, shard_bytes)
    return results.where(size("hit_words") == 0).select("row.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a digest of the matched item ids."""
    results = find_benchmark_passages(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return results.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
