"""Insult lexicon used by the quality rules to detect abuse: a fixed English list plus learned terms.

No fixed list covers every language in a corpus, so additional terms are learned from human-labelled
documents. Learning and counting use only built-in Spark functions.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    broadcast,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    xxhash64,
)

from dialtally.operators.columns import with_column_evaluated_once
from dialtally.sources.files import exists, join_path
from dialtally.sources.scratch import materialize

# Common English insults. Some have harmless uses, so density matters more than presence.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumb dumbass fuck fucking idiot imbecile jerk "
    "loser moron pathetic scum scumbag shit slut stupid trash whore worthless"
).split()

# Longer tokens are not plausible lexicon entries.
_MAX_TERM_LENGTH = 40
_SIGNATURE_SIZE = 16


class InsultLearningConfig(NamedTuple):
    """Sample size limit, selection thresholds and lexicon size limit for learning insults.

    A word must appear in at least ``min_texts`` toxic texts and in more than twice as many toxic as
    clean texts. It must also be at least ``min_lift`` times as likely in a toxic text as in a clean
    one. The lift threshold excludes ordinary words when most labels are toxic.
    """

    sample_rows: int = 10_000
    min_texts: int = 4
    min_lift: float = 15.0
    max_terms: int = 2_000


def _build_trie_pattern(terms: Iterable[str]) -> str:
    """Build a regex with common prefixes factored out, so extra terms add little matching time."""
    suffixes = defaultdict(set)
    for term in terms:
        suffixes[term[:1]].add(term[1:])
    branches = [
        prefix and re.escape(prefix) + _build_trie_pattern(suffixes[prefix])
        for prefix in sorted(suffixes)
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches) or '(?!)'})"


def count_insults(text: Column | str, insults: Iterable[str]) -> Column:
    """Count case-insensitive, whole-word matches of ``insults``, allowing a plural "s"."""
    pattern = rf"(?iu)\P{{L}}{_build_trie_pattern(filter(None, insults))}s?(?!\p{{L}})"
    return regexp_count(concat(lit(" "), text), lit(pattern))


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    """Sample distinct texts with their label, ``vocabulary`` and smallest shingle hashes (``least``)."""
    valid_labels_df = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    sample_df = valid_labels_df.orderBy(xxhash64("doc_id"), "doc_id", "toxic").limit(
        sample_rows
    )
    texts_df = docs.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    texts_df = with_column_evaluated_once(
        texts_df, "words", regexp_extract_all("text", lit(r"\p{L}+"), 0)
    )
    shingle_hashes = transform(
        "words",
        lambda word, i: xxhash64(word, get("words", i + 1), get("words", i + 2)),
    )
    features_df = texts_df.where(size("words") > 0).select(
        "toxic",
        xxhash64("toxic", "text").alias("text_id"),
        F.slice(
            sort_array(array_distinct(shingle_hashes)), 1, _SIGNATURE_SIZE + 1
        ).alias("least"),
        lower(concat_ws(" ", array_distinct("words"))).alias("vocabulary"),
    )
    return materialize(features_df.distinct())


def _deduplicate_sample(texts_df: DataFrame) -> DataFrame:
    """Drop near-duplicates so that harmless words in a widely copied toxic text are not learned.

    Texts are bucketed by label and by each adjacent pair of their smallest shingle hashes.
    Near-duplicates almost always share a bucket, while unrelated texts rarely do.
    """
    hash_pairs = arrays_zip(
        F.slice("least", 1, _SIGNATURE_SIZE), F.slice("least", 2, _SIGNATURE_SIZE)
    )
    buckets_df = texts_df.select("toxic", "text_id", explode(hash_pairs).alias("mark"))
    min_text_id = F.min("text_id").over(Window.partitionBy("toxic", "mark"))
    duplicates_df = buckets_df.withColumn("first", min_text_id).where("text_id > first")
    return texts_df.join(duplicates_df.select("text_id"), "text_id", "anti")


def learn_insults(
    docs: DataFrame,
    labels: DataFrame,
    config: InsultLearningConfig = InsultLearningConfig(),
) -> list[str]:
    """Learn the lowercase words associated with documents whose ``doc_id`` is labelled ``toxic``.

    Learning uses the full texts for a deterministic sample of the labels. Words are sorted by
    descending frequency in toxic texts, with ties broken by code point. Null IDs, null labels, texts
    without words and other columns are ignored, and duplicate texts count once. The result is empty
    unless the sample has both toxic and clean texts.
    """
    texts_df = _deduplicate_sample(
        _sample_labelled_texts(docs, labels, config.sample_rows)
    )
    is_toxic = col("toxic")
    count_exprs = count_if(is_toxic).alias("in_toxic"), count_if(~is_toxic).alias(
        "in_clean"
    )
    n_toxic, n_clean = texts_df.agg(*count_exprs).first()
    words_df = texts_df.withColumn(
        "word", explode(array_distinct(split("vocabulary", " ")))
    )
    in_toxic = col("in_toxic")
    in_clean = col("in_clean")
    smoothed_clean_rate = (in_clean + 0.5) / (n_clean + 1)
    candidates_df = (
        words_df.where(length("word") <= _MAX_TERM_LENGTH)
        .groupBy("word")
        .agg(*count_exprs)
        .where((in_toxic >= config.min_texts) & (in_toxic > 2 * in_clean))
        .where(in_toxic >= config.min_lift * n_toxic * smoothed_clean_rate)
    )
    top_terms_df = candidates_df.orderBy(in_toxic.desc(), "word").limit(
        config.max_terms
    )
    return [row.word for row in top_terms_df.collect()]


def build_insult_lexicon(docs: DataFrame, data_dir: str) -> list[str]:
    """Return ``INSULTS``, plus terms learned from ``docs`` if ``data_dir`` has a ``labels`` table."""
    spark = docs.sparkSession
    path = join_path(data_dir, "labels.parquet")
    learned_terms = (
        learn_insults(docs, spark.read.parquet(path)) if exists(spark, path) else []
    )
    return [*INSULTS, *learned_terms]
