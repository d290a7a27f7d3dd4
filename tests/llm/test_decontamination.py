"""Tests for benchmark decontamination, comparing multi-pattern search with a brute-force scan."""

import hashlib
import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from dialtally.llm import decontamination
from dialtally.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from dialtally.llm.wu_manber import WindowSearch
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_words, sample_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_decontaminate(rows, items):
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ids_by_ngram[words[start : start + 10]].add(item_id)
    lengths = set(map(len, ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids_by_ngram[words[start : start + length]]
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        )


@pytest.mark.parametrize("shard_bytes", [decontamination.SHARD_BYTES, 1500])
def test_matches_brute_force_regardless_of_shard_size(spark, shard_bytes):
    rng = random.Random(4)

    def random_text(length):
        return "".join(
            rng.choices(["ab ", "AB_", "É,", "é\n", "longerthaneight7 "], k=length)
        )

    items = [(n, random_text(rng.choice([5, 7, 9, 10, 11, 30]))) for n in range(60)]
    items += [
        (60, None),
        (61, "?!"),
        (None, "same row"),
        (9, "END"),
        (62, EDGE_CASE_ROWS[5][1][-90:]),
    ]
    rows = [
        (n, random_text(n % 20) + rng.choice(items[:60])[1] * (n % 3))
        for n in range(100, 400)
    ]
    rows += EDGE_CASE_ROWS
    result = decontamination.find_benchmark_passages(
        documents(spark, rows),
        make_df(spark, ITEMS_SCHEMA, items),
        shard_bytes=shard_bytes,
    )
    assert_same_rows(result.drop("spans"), list(brute_force_decontaminate(rows, items)))


def test_reports_spans_and_drops_contaminated_documents(spark):
    items = make_df(spark, ITEMS_SCHEMA, [(10, "one two three"), (9, "three four")])
    rows = [
        (1, "One, two; THREE four x three four"),
        (2, "one two"),
        (3, "three"),
        (4, None),
    ]
    docs = documents(spark, [*rows, rows[1]]).coalesce(1)
    matches = (
        decontamination.find_benchmark_passages(docs, items)
        .where("n_hit > 0")
        .collect()
    )
    assert matches == [(1, 7, 6, [(0, 4), (5, 7)], ["10", "9"])]
    clean_docs = decontamination.drop_contaminated(docs, items)
    assert_same_rows(clean_docs, documents(spark, [*rows[1:], rows[1]]))


def test_shift_table_skips_most_positions():
    item = TokenizedTexts(
        pa.array([" ".join(generate_words(1, 200))]), ALPHANUMERIC_TABLE
    )
    search = WindowSearch(item, np.arange(191), 10)
    words = TokenizedTexts(
        pa.array([" ".join(generate_words(2, 20_000))]), ALPHANUMERIC_TABLE
    )
    assert len(search.possible_starts(words.hashes)) < 100


def test_hash_collisions_are_not_reported_as_matches():
    item, text = (
        TokenizedTexts(pa.array([raw]), ALPHANUMERIC_TABLE)
        for raw in ("a b c", "x y z a b c")
    )
    text.hashes[:3] = item.hashes
    assert list(WindowSearch(item, np.arange(1), 3).occurrences(text)) == [
        (0, 3, b"a b c", [0])
    ]


def test_shared_prompt_reports_all_matching_item_ids(spark):
    prompt = generate_words(1, 14)
    items = [(n, " ".join(prompt + generate_words(10 + n, 5))) for n in range(2000)]
    rows = [
        (1, " ".join(prompt * 50)),
        (2, items[7][1][-69:]),
        (3, " ".join(prompt[:9])),
    ]
    result = decontamination.find_benchmark_passages(
        documents(spark, rows), make_df(spark, ITEMS_SCHEMA, items)
    )
    expected = list(brute_force_decontaminate(rows, items))
    assert [len(row[-1]) for row in expected] == [2000, 1, 0]
    assert_same_rows(result.drop("spans"), expected)


def test_matcher_peak_memory_is_proportional_to_benchmark_size():
    texts = [" ".join(generate_words(n, 60)) for n in range(2500)]
    items = pa.table({"item_id": list(map(str, range(2500))), "text": texts})
    tracemalloc.start()
    decontamination._BenchmarkMatcher(items, 10)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 25 * items.nbytes


def test_empty_documents_or_benchmark(spark):
    items = make_df(spark, ITEMS_SCHEMA, [(1, "a")])
    docs = documents(spark, [(1, "a")])
    assert decontamination.find_benchmark_passages(docs.limit(0), items).collect() == []
    assert (
        decontamination.drop_contaminated(docs, items.limit(0)).collect()
        == docs.collect()
    )


def test_sample_documents(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    reference_rows = brute_force_decontaminate(
        sample_rows(data_dir, "documents", "doc_id", "text"),
        sample_rows(data_dir, "benchmark", "item_id", "text"),
    )
    expected = [
        (*row, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), row[2] > 0)
        for *row, ids in reference_rows
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(decontamination.benchmark_contamination(spark, data_dir), expected)
