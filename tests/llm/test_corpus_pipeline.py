"""Test that each stage removes only the content it targets from a synthetic corpus."""

import pytest
from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from dialtally.sources.scratch import materialize
from tests.building import make_df
from tests.comparing import assert_survives_shuffle_output_loss
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_words,
)

BENCHMARK_ITEM = " ".join(generate_words(900, 20))
FOOTER = "Thank you for reading our newsletter"


def make_corpus(spark, rows):
    source = when(col("doc_id") % 2 == 0, "even")
    lang = lit(None).cast("string")
    n_chars = length("text").cast("bigint")
    return documents(spark, rows).withColumns(
        {"lang": lang, "source": source, "n_chars": n_chars}
    )


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = make_df(
        spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM), (None, None)]
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_produces_expected_documents(spark, folder):
    clean_texts = {
        doc_id: " ".join(generate_words(doc_id, 100)) for doc_id in range(20)
    }
    rows = [
        (doc_id, f"{text}\n{FOOTER}" if doc_id >= 15 else text)
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (30, "too short"),
        (31, clean_texts[0]),
        (32, " ".join(apply_random_edits(clean_texts[1].split(), 1, 2))),
        (33, f"{' '.join(generate_words(33, 80))} {BENCHMARK_ITEM}"),
    ]
    docs, removed_ids = make_corpus(spark, rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_docs = materialize(stage(spark, docs, folder))
        assert filtered_docs.dtypes == docs.dtypes
        removed_ids.append(
            {row.doc_id for row in docs.join(filtered_docs, "doc_id", "anti").collect()}
        )
        docs = filtered_docs
    assert removed_ids == [{30}, set(), {31, 32}, {33}]
    assert {row.doc_id: row.text for row in docs.collect()} == {
        **clean_texts,
        15: rows[15][1],
    }
    assert docs.where("n_chars != length(text)").isEmpty()
    mixed_docs = corpus_pipeline.mix_sources(spark, docs, folder)
    assert dict(mixed_docs.groupBy("source").count().collect()) == {
        "even": 20,
        None: 10,
    }


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_rules", {6}),
        ("line_dedup", {1, 2, 3, 4, 5, 6, 7, 8, None}),
        ("near_dedup", {1, 3, 4, 5, 6, 7, 8, None}),
        ("decontamination", {1, 2, 3, 4, 5, 6, 7, 8, None}),
        ("source_mixing", {4, 5, 6, 7, 8, None}),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, folder, name, ids):
    result = dict(corpus_pipeline.STAGES)[name](
        spark, make_corpus(spark, EDGE_CASE_ROWS), folder
    ).collect()
    assert {row.doc_id for row in result} == ids
    assert {row.key for row in result} == {"mine"}


@pytest.mark.parametrize("name", ["line_dedup", "near_dedup", "source_mixing"])
def test_stages_recover_from_shuffle_output_loss(spark, cluster_like, folder, name):
    docs = make_corpus(
        spark,
        [
            (doc_id, f"{' '.join(generate_words(doc_id % 50, 60))}\n{FOOTER}")
            for doc_id in range(80)
        ],
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    assert_survives_shuffle_output_loss(spark, lambda: stage(spark, docs, folder))


def test_empty_corpus_returns_no_rows(spark, folder):
    make_corpus(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
