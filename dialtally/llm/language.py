"""Language identification using rank-order profiles, following Cavnar and Trenkle, "N-Gram-Based
Text Categorization" (1994).

A profile lists the most frequent n-grams of one to three characters, after lowercasing and
collapsing word separators to a single space. The distance from a document to a language is the sum
of its n-grams' rank differences against that language's profile (the out-of-place measure). Training
counts all texts and shuffles only per-task partial counts. Prediction requires no shuffle.
"""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    crc32,
    desc,
    row_number,
    sort_array,
    struct,
)

from dialtally.llm.batches import iter_chunks, make_text_udf
from dialtally.llm.corpus import read_corpus_table
from dialtally.llm.words import positions_within_groups

UNDETERMINED = "und"
LANGUAGE_NGRAMS = 1000
DOCUMENT_NGRAMS = 300
# Together with the profile size, this limits how much data is collected and broadcast.
MAX_LANGUAGES = 2000

# Each n-gram is packed into one integer, using 21 bits per code point.
Profiles = dict[str, list[int]]

_SPACE_CODE_POINT = ord(" ")
_CHUNKS_PER_FLUSH = 64


class _TextNormalizer:
    """Normalizes text to lowercase letters and combining marks, caching character lookups per task."""

    def __init__(self) -> None:
        self._folded = np.zeros(0x110000, np.int32)

    def ngrams(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.int32)
        if not (normalized := self._folded.take(code_points)).all():
            for code_point in np.unique(code_points[normalized == 0]).tolist():
                is_word_char = unicodedata.category(chr(code_point))[0] in "LM"
                self._folded[code_point] = (
                    ord(chr(code_point).lower()[0])
                    if is_word_char
                    else _SPACE_CODE_POINT
                )
            normalized = self._folded.take(code_points)
        is_word_char = normalized != _SPACE_CODE_POINT
        chars = normalized[
            np.append(True, is_word_char[1:] | is_word_char[:-1])
        ].astype(np.int64)
        bigrams = chars[:-1] << 21 | chars[1:]
        return np.concatenate(
            [normalized[is_word_char], bigrams, bigrams[:-1] << 21 | chars[2:]]
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per language from batches of ``lang`` and ``text``."""
    normalizer, partial_counts = _TextNormalizer(), []

    def flush() -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(partial_counts).group_by(
            ["lang", "ngram"], use_threads=False
        )
        partial_counts.clear()
        return grouped.aggregate([("n", "sum")]).to_batches()

    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            for texts in iter_chunks(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                chunk_ngrams = np.concatenate(
                    [normalizer.ngrams(text) for text in texts.to_pylist()]
                )
                ngrams, n = np.unique(chunk_ngrams, return_counts=True)
                partial_counts.append(
                    pa.table({"lang": pa.repeat(lang, len(n)), "ngram": ngrams, "n": n})
                )
                if len(partial_counts) == _CHUNKS_PER_FLUSH:
                    yield from flush()
    if partial_counts:
        yield from flush()


def learn_profiles(
    labelled_docs: DataFrame, profile_size: int = LANGUAGE_NGRAMS
) -> Profiles:
    """Return the ``profile_size`` most frequent n-grams per ``lang``, counting each ``text`` in full.

    Ties go to the shorter n-gram, then are broken by code point. Rows with a null language or no
    words are ignored, and duplicate rows are counted each time. Raises ``ValueError`` if there are
    more than ``MAX_LANGUAGES`` languages.
    """
    train_df = labelled_docs.select(col("lang").cast("string"), "text").dropna()
    counts_df = train_df.mapInArrow(
        _count_ngrams, "lang string, ngram bigint, n_sum bigint"
    )
    totals_df = counts_df.groupBy("lang", "ngram").agg(F.sum("n_sum").alias("n"))
    # Spark keeps only each task's top n-grams per language before shuffling for this window.
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "ngram"))
    top_ngrams_df = totals_df.withColumn("rank", rank).where(
        col("rank") <= profile_size
    )
    ranked_ngrams = sort_array(collect_list(struct("rank", "ngram")))["ngram"]
    profiles = dict(
        top_ngrams_df.groupBy("lang")
        .agg(ranked_ngrams)
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values")
    return profiles


class _LanguageIdentifier:
    def __init__(self, profiles: Profiles, document_ngrams: int) -> None:
        self._folding = _TextNormalizer()
        self._document_ngrams = document_ngrams
        self._languages = sorted(profiles)
        self._penalty = max([document_ngrams, *map(len, profiles.values())])
        entries = sorted(
            (ngram, lang_idx, rank)
            for lang_idx, lang in enumerate(self._languages)
            for rank, ngram in enumerate(profiles[lang])
        )
        columns = np.array(entries, np.int64).reshape(-1, 3).T
        self._ngram, self._language, self._rank = np.ascontiguousarray(columns)

    def __call__(self, texts: pa.Array) -> list[tuple[str, float]]:
        return [self._identify(text or "") for text in texts.to_pylist()]

    def _identify(self, text: str) -> tuple[str, float]:
        if not self._languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = np.unique(self._folding.ngrams(text), return_counts=True)
        profile = ngrams[np.argsort(-counts, kind="stable")[: self._document_ngrams]]
        # A shared n-gram scores the maximum penalty minus its rank difference; a missing one scores 0.
        starts, ends = (
            np.searchsorted(self._ngram, profile, side) for side in ("left", "right")
        )
        doc_ranks = np.repeat(np.arange(len(profile)), ends - starts)
        entry_indices = starts[doc_ranks] + positions_within_groups(ends - starts)
        ngram_scores = self._penalty - np.abs(self._rank[entry_indices] - doc_ranks)
        lang_scores = np.bincount(
            self._language[entry_indices], ngram_scores, len(self._languages)
        )
        best_idx = int(lang_scores.argmax())
        return self._languages[best_idx], lang_scores[best_idx] / (
            self._penalty * len(profile)
        )


def identify_languages(
    docs: DataFrame, profiles: Profiles, document_ngrams: int = DOCUMENT_NGRAMS
) -> DataFrame:
    """Predict the closest language for each row, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is ``1 - distance / max_distance``. Ties go to the first language in code point order.
    Texts are never truncated. A null text or one without letters gets ``und`` with score 0, as does
    every text if there are no profiles. Duplicate rows are preserved and other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    identify_udf = make_text_udf(
        lambda: _LanguageIdentifier(broadcast_profiles.value, document_ngrams),
        "struct<lang_pred: string, score: double>",
    )
    return docs.select("doc_id", identify_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set, the third of documents excluded from training."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using profiles trained on two thirds of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs, learn_profiles(docs.where(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
