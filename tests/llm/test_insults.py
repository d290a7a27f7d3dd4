"""Tests for counting insults and for learning insult terms from synthetic and labelled texts."""

import random
import re
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from dialtally.llm import quality
from dialtally.llm.corpus import read_corpus_table
from dialtally.llm.insults import InsultLearningConfig, count_insults, learn_insults
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_words,
)

# Synthetic (doc_id, text, toxic) rows. The first ten contain two made-up insults.
LABELED_ROWS = [
    (
        n,
        f"the {' '.join(generate_words(n, 80))}{' Grümpf, zorbel!' * (n < 10)}",
        int(n < 10),
    )
    for n in range(60)
]


def make_labels_df(spark, rows):
    return make_df(
        spark,
        "doc_id bigint, toxic int",
        [(doc_id, toxic) for doc_id, _, toxic in rows],
    )


def run_learn_insults(spark, rows, **config_kwargs):
    docs = documents(spark, [row[:2] for row in rows]).withColumn("toxic", lit("mine"))
    return learn_insults(
        docs, make_labels_df(spark, rows), InsultLearningConfig(**config_kwargs)
    )


@pytest.mark.parametrize("terms", [[], [""], ["a", "ab", "abé", "bs", "éa"]])
def test_counts_match_naive_search(spark, terms):
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices("aAbéÉs ,1", k=n % 40))) for n in range(400)]
    forms = {term + suffix for term in terms if term for suffix in ("", "s")}
    expected = [
        (n, sum(word in forms for word in re.findall("[abés]+", text.lower())))
        for n, text in rows
    ]
    result = documents(spark, rows).select(
        "doc_id", count_insults("text", terms).alias("n")
    )
    assert_same_rows(result, expected)


def test_learns_injected_terms_despite_edge_case_rows(spark):
    edge_cases = [(doc_id and doc_id + 100, text, 1) for doc_id, text in EDGE_CASE_ROWS]
    unlabeled = [
        (n, f"zorbel {' '.join(generate_words(n, 20))}", None) for n in range(200, 220)
    ]
    assert run_learn_insults(spark, LABELED_ROWS + edge_cases + unlabeled) == [
        "grümpf",
        "zorbel",
    ]


def test_duplicated_toxic_text_adds_no_false_positive_terms(spark):
    words = LABELED_ROWS[0][1].split()
    duplicates = [
        (n, " ".join(apply_random_edits(words, n, n % 2)), 1) for n in range(100, 140)
    ]
    assert run_learn_insults(spark, LABELED_ROWS + duplicates) == ["grümpf", "zorbel"]


def test_respects_sample_rows_and_max_terms(spark):
    assert run_learn_insults(spark, LABELED_ROWS, sample_rows=3) == []
    assert run_learn_insults(spark, LABELED_ROWS, max_terms=1) == ["grümpf"]


@pytest.mark.parametrize(
    "rows", [[], LABELED_ROWS[:10], LABELED_ROWS[10:]], ids=["none", "toxic", "clean"]
)
def test_learning_requires_both_toxic_and_clean_examples(spark, rows):
    assert run_learn_insults(spark, rows) == []


def test_pipeline_drops_unlabeled_texts_with_learned_insults(spark, tmp_path):
    make_labels_df(spark, LABELED_ROWS[3:]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = documents(spark, [row[:2] for row in LABELED_ROWS])
    filtered_docs = corpus_pipeline.apply_quality_rules(spark, docs, str(tmp_path))
    assert_same_rows(filtered_docs.select("doc_id"), [(n,) for n in range(10, 60)])


def test_detects_held_out_abuse_in_every_language(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    insults = learn_insults(docs, labels.where(~is_held_out))
    held_out = docs.join(labels.where(is_held_out), "doc_id")
    flags_by_group = defaultdict(list)
    for row in (
        quality.evaluate_quality_rules(held_out, insults)
        .join(held_out, "doc_id")
        .collect()
    ):
        is_abusive = row.failed_rules >> quality.RULES["abusive"].bit & 1
        flags_by_group[row.lang if row.toxic else "clean"].append(is_abusive)
    assert mean(flags_by_group.pop("clean")) <= 0.005
    assert len(flags_by_group) == 4 and min(map(mean, flags_by_group.values())) >= 0.6
    assert mean(sum(flags_by_group.values(), [])) >= 0.9
