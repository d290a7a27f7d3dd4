"""Detect license texts and notices anywhere in a document using the Dice coefficient.

Texts and templates are normalized to lowercase words without punctuation. Let A and T be the word
bigram multisets of a passage and a template, and s the size of their intersection. They match if
2s / (|A| + |T|) reaches the threshold t. This requires s >= |T| t / (2 - t) and
|A| <= |T| (2 - t) / t, so a template is scored only where enough of its bigrams fall within a window
of that length. No shuffle is required.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    concat_ws,
    lit,
    size,
    sort_array,
    transform,
    try_element_at,
)

from dialtally.llm.batches import make_text_udf
from dialtally.llm.corpus import read_corpus_table
from dialtally.llm.license_templates import CATEGORIES, TEMPLATES, LicenseTemplate
from dialtally.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts, hash_ngrams

SIMILARITY_THRESHOLD = 0.85

# No-break space, dashes and typographic quotes. Each is replaced by one space to preserve offsets.
_TYPOGRAPHY_PATTERN = r"[\x{A0}\x{2010}-\x{201F}]"
_US_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
}
_FILTER_BITS = 18
_MATCHES_SCHEMA = "array<struct<start: int, end: int, license: string, category: string, dice: double>>"


class _Passage(NamedTuple):
    shared: int
    dice: float
    first: int
    last: int
    template: LicenseTemplate


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts ignoring case and punctuation, normalizing token hashes to US spellings."""
    tokens = TokenizedTexts(
        pc.replace_substring_regex(texts, _TYPOGRAPHY_PATTERN, " "), ALPHANUMERIC_TABLE
    )
    spellings = TokenizedTexts(
        pa.array(map(" ".join, _US_SPELLINGS.items())), ALPHANUMERIC_TABLE
    )
    for uk_hash, us_hash in spellings.hashes.reshape(-1, 2):
        tokens.hashes[tokens.hashes == uk_hash] = us_hash
    return tokens


class _LicenseScanner:
    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float) -> None:
        self._templates = templates
        self._threshold = threshold
        template_bigrams = [
            hash_ngrams(tokenize_normalized(pa.array([t.text])).hashes, 2)
            for t in templates
        ]
        # A bigram's ID is its index in the sorted vocabulary of all template bigrams.
        self._known = np.unique(np.concatenate(template_bigrams))
        self._wanted = [
            Counter(np.searchsorted(self._known, bigrams).tolist())
            for bigrams in template_bigrams
        ]
        self._has = np.array(
            [np.isin(self._known, bigrams) for bigrams in template_bigrams]
        )
        self._may_be_known = np.zeros(2**_FILTER_BITS, bool)
        self._may_be_known[self._known >> np.uint64(64 - _FILTER_BITS)] = True

    def __call__(self, texts: pa.Array) -> list[list[tuple]]:
        tokens = tokenize_normalized(texts)
        bigrams = hash_ngrams(tokens.hashes, 2)
        positions = np.flatnonzero(
            self._may_be_known[bigrams >> np.uint64(64 - _FILTER_BITS)]
        )
        bigram_ids = np.searchsorted(self._known, bigrams[positions]) % len(self._known)
        is_known = self._known[bigram_ids] == bigrams[positions]
        positions = positions[is_known]
        bigram_ids = bigram_ids[is_known]
        passages_by_text = defaultdict(list)
        for template, bigram_counts, in_template in zip(
            self._templates, self._wanted, self._has
        ):
            mask = in_template[bigram_ids]
            for text_idx, passage in self._passages(
                tokens, template, bigram_counts, positions[mask], bigram_ids[mask]
            ):
                passages_by_text[text_idx].append(passage)
        return [
            _resolve_overlaps(tokens, text_idx, passages_by_text[text_idx])
            for text_idx in range(len(texts))
        ]

    def _passages(
        self,
        tokens: TokenizedTexts,
        template: LicenseTemplate,
        bigram_counts: Counter,
        positions: np.ndarray,
        bigram_ids: np.ndarray,
    ) -> Iterator[tuple[int, _Passage]]:
        """Yield the text index and best passage for each candidate start that meets the threshold.

        Candidate starts are pruned using the minimum overlap and maximum length bounds.
        """
        template_size = bigram_counts.total()
        ratio = self._threshold / (2 - self._threshold)
        min_shared = math.ceil(template_size * ratio - 1e-9)
        max_length = math.floor(template_size / ratio + 1e-9)
        if not 0 < min_shared <= len(positions):
            return
        window_spans = (
            positions[min_shared - 1 :] - positions[: len(positions) - min_shared + 1]
        )
        for start in np.flatnonzero(window_spans < max_length):
            first = int(positions[start])
            text_idx = int(tokens.text_of(first))
            stop = np.searchsorted(
                positions, min(first + max_length, tokens.bounds[text_idx + 1] - 1)
            )
            unmatched = dict(bigram_counts)
            n_shared = 0
            best = (0.0, 0, 0)
            for pos, bigram_id in zip(
                positions[start:stop].tolist(), bigram_ids[start:stop].tolist()
            ):
                if unmatched[bigram_id]:
                    unmatched[bigram_id] -= 1
                    n_shared += 1
                    best = max(
                        best,
                        (
                            2 * n_shared / (pos - first + 1 + template_size),
                            n_shared,
                            pos + 1,
                        ),
                    )
            dice, n_shared, last = best
            if dice >= self._threshold:
                yield text_idx, _Passage(n_shared, dice, first, last, template)


def _resolve_overlaps(
    tokens: TokenizedTexts, text_idx: int, passages: list[_Passage]
) -> list[tuple]:
    """Greedily select the best non-overlapping passages and compute their character offsets."""
    covered_positions, selected = set(), []
    for passage in sorted(
        passages, key=lambda p: (-p.shared * p.dice, p.first, p.template)
    ):
        span = range(passage.first, passage.last + 1)
        if covered_positions.isdisjoint(span):
            covered_positions.update(span)
            selected.append(passage)
    matches = []
    byte_offset = tokens.text_starts[text_idx]
    end = 0
    for _, dice, first, last, template in sorted(
        selected, key=lambda passage: passage.first
    ):
        start = end + len(tokens.raw[byte_offset : tokens.starts[first]].decode())
        byte_offset = tokens.ends[last]
        end = start + len(tokens.raw[tokens.starts[first] : byte_offset].decode())
        matches.append((start, end, template.license, template.category, dice))
    return matches


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id`` and its non-overlapping license ``matches``, sorted by position.

    Each match has ``start`` and exclusive ``end`` offsets in code points, ``license``, ``category``
    and ``dice``. Overlaps are resolved by the highest product of shared bigram count and Dice
    coefficient, then by earliest position, then by license name. Texts are never truncated, and
    null or empty texts have no matches. Duplicate rows are preserved and other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    if not templates or not 0 < threshold <= 1:
        raise ValueError("A scan needs templates and a threshold above 0 and at most 1")
    scan_udf = make_text_udf(
        lambda: _LicenseScanner(templates, threshold), _MATCHES_SCHEMA
    )
    return docs.select("doc_id", scan_udf("text").alias("matches"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, most restrictive category and match spans."""
    matches_df = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    categories = array_intersect(lit(list(CATEGORIES)), "matches.category")
    spans = transform(
        "matches", lambda m: concat_ws(":", m["license"], m["start"], m["end"])
    )
    return matches_df.select(
        "doc_id",
        size("matches").cast("bigint").alias("n_matches"),
        array_join(sort_array(array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
        try_element_at(categories, lit(-1)).alias("category"),
        array_max("matches.dice").alias("best_dice"),
        array_join(spans, ",").alias("spans"),
    )
