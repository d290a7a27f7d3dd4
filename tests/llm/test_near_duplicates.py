"""Tests for near-duplicate clustering, using all-pairs alignment as the reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from dialtally.llm import near_duplicates
from dialtally.llm.alignment import (
    banded_distance,
    banded_distances,
    is_within_edit_distance,
)
from dialtally.llm.order_minhash import Sketcher, SketchConfig
from dialtally.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from tests.comparing import assert_same_rows, edit_distance
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_words,
    sample_rows,
)


def sketches(words):
    return set(
        Sketcher(SketchConfig())(
            TokenizedTexts(pa.array([" ".join(words)]), ALPHANUMERIC_TABLE).hashes
        )
    )


def find_similar_pairs(texts):
    counts = {doc_id: Counter(words) for doc_id, words in texts.items()}
    for a, b in combinations(sorted(texts), 2):
        min_len, max_len = sorted((len(texts[a]), len(texts[b])))
        max_edits = max_len // 5
        if (
            max_len - min_len <= max_edits
            and max_len - (counts[a] & counts[b]).total() <= max_edits
        ):
            if is_within_edit_distance(texts[a], texts[b], max_edits):
                yield a, b


def classes(ids, edges):
    class_ids = {doc_id: doc_id for doc_id in ids}
    for edge in edges:
        low, high = sorted(class_ids[node] for node in edge)
        class_ids = {
            doc_id: low if class_id == high else class_id
            for doc_id, class_id in class_ids.items()
        }
    sizes = Counter(class_ids.values())
    return [
        (doc_id, class_id, sizes[class_id]) for doc_id, class_id in class_ids.items()
    ]


def test_banded_distance_matches_full_edit_distance():
    rng = random.Random(5)
    for _ in range(3000):
        left = rng.choices("abc", k=rng.randrange(30))
        right = rng.choice([rng.choices("abc", k=rng.randrange(30)), left[2:] + ["a"]])
        band = rng.randrange(20)
        expected = edit_distance(left, right)
        actual = banded_distance(left, right, band, stripe_rows=rng.randint(1, 9))
        assert actual == expected if expected <= band else actual >= expected
        assert is_within_edit_distance(left, right, band) == (expected <= band)


def test_batched_banded_distances_match_full_edit_distance():
    rng = random.Random(6)
    for band in [*range(12)] * 10:
        text = rng.choices(range(3), k=rng.randint(band + 1, 16))
        candidates = [
            rng.choices(range(3), k=len(text) + rng.randint(-band, band))
            for _ in range(30)
        ]
        actual = banded_distances(np.array(text), list(map(np.array, candidates)), band)
        expected = np.array(
            [edit_distance(text, candidate) for candidate in candidates]
        )
        assert (actual.clip(max=band + 1) == expected.clip(max=band + 1)).all()


def test_band_widens_up_to_edit_distance_limit():
    words = generate_words(1, 6000)
    rotated = words[600:] + words[:600]
    assert is_within_edit_distance(
        words, rotated, 1200
    ) and not is_within_edit_distance(words, rotated, 1199)


def test_sketches_depend_on_word_order_and_repetition():
    first = generate_words(1, 300)
    second = generate_words(2, 300)
    original = sketches(first + second)
    assert len(original & sketches(apply_random_edits(first + second, 1, 1))) > 40
    assert len(original & sketches(second + first)) < 24
    assert len(sketches(first[:10] * 2) & sketches(first[:10] * 20)) < 3


@pytest.mark.parametrize("distance, recall", [(11, 0.99), (8, 0.85)])
def test_near_duplicates_with_evenly_spaced_edits_share_a_sketch(distance, recall):
    n_matched = 0
    for seed in range(200):
        original = generate_words(seed, 20 * distance)
        edited = list(original)
        edited[::distance] = generate_words(seed + 1000, 20)
        n_matched += bool(sketches(original) & sketches(edited))
    assert n_matched >= 200 * recall


@pytest.mark.parametrize("block_texts", [near_duplicates.TEXTS_PER_BLOCK, 7])
def test_clusters_all_similar_pairs_within_a_bucket(spark, cluster_like, block_texts):
    passage = generate_words(1, 70)
    base = generate_words(2, 100)
    chain = [generate_words(3, 100)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], step, 6))
    texts = [
        *(passage + generate_words(100 + n, 15 + n % 20) for n in range(80)),
        *(apply_random_edits(base, n, 3 + n % 16) for n in range(80)),
        *chain,
        base[50:] + base[:50],
    ]
    random.Random(2).shuffle(texts)
    texts = dict(enumerate(texts + texts[:10]))
    sketches_by_id = {doc_id: sketches(words) for doc_id, words in texts.items()}
    edges = [
        (a, b)
        for a, b in find_similar_pairs(texts)
        if sketches_by_id[a] & sketches_by_id[b]
    ]
    docs = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    )
    result = near_duplicates.classify_near_duplicates(docs, block_texts=block_texts)
    assert_same_rows(result, classes(texts, edges))


def test_edge_case_rows(spark):
    long_near_dup = " ".join(apply_random_edits(EDGE_CASE_ROWS[5][1].split(), 1, 100))
    extra_rows = [
        (20, long_near_dup),
        (21, "A text, without an ID!"),
        (None, "nameless and alone"),
    ]
    docs = documents(spark, EDGE_CASE_ROWS + extra_rows)
    singletons = [(doc_id, doc_id, 1) for doc_id in (3, 4, 5, 7, 8, None)]
    paired = [(1, 1), (2, 1), (6, 6), (20, 6), (8, 8), (8, 8), (21, 21), (None, 21)]
    result = near_duplicates.classify_near_duplicates(docs)
    assert_same_rows(result, singletons + [(*pair, 2) for pair in paired])
    deduplicated = [
        EDGE_CASE_ROWS[0],
        *EDGE_CASE_ROWS[2:8],
        EDGE_CASE_ROWS[9],
        *extra_rows[1:],
    ]
    assert_same_rows(
        near_duplicates.drop_near_duplicates(docs), documents(spark, deduplicated)
    )


def test_empty_input(spark):
    assert (
        near_duplicates.classify_near_duplicates(documents(spark, [])).collect() == []
    )


def test_recall_and_precision_on_sample_documents(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    rows = sample_rows(data_dir, "documents", "doc_id", "text")
    texts = {
        doc_id: text.lower().encode().translate(ALPHANUMERIC_TABLE).split()
        for doc_id, text in rows
    }
    edges = list(find_similar_pairs(texts))
    actual = {
        row[0]: row[1]
        for row in near_duplicates.near_duplicate_classes(spark, data_dir).collect()
    }
    inexact_pairs = [(a, b) for a, b in edges if texts[a] != texts[b]]
    assert (
        sum(actual[a] == actual[b] for a, b in inexact_pairs)
        >= 0.95 * len(inexact_pairs)
        > 20
    )
    expected = {doc_id: class_id for doc_id, class_id, _ in classes(texts, edges)}
    assert all(
        expected[doc_id] == expected[class_id] for doc_id, class_id in actual.items()
    )
