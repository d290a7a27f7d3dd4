"""Test targets against a water-filling reference, and positions against hand-computed schedules."""

import math
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, size

from dialtally.llm import curriculum
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents

DOCS_SCHEMA = "doc_id bigint, source string, text string"
SCHEDULES_SCHEMA = "source string, schedule array<double>"


def compute_water_filling_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, remaining_budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_meets_targets(rows):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = compute_water_filling_targets(source_sizes)
    for row in rows:
        assert (row.source_size, row.target) == pytest.approx(
            (source_sizes[row.source], targets[row.source])
        )
        assert row.taken in (0, row.size, 2 * row.size)
        assert (
            abs(sampled_sizes[row.source] - row.target) <= max_doc_sizes[row.source] / 2
        )


def test_positions_follow_inverse_cdf_of_schedule(spark):
    schedules = {
        "rising": [0.0, 2.0],
        "flat": [1.0],
        "late": [0.0, 0.0, 4.0],
        "off": [0.0],
    }
    rows = [
        (doc_id, source, "word")
        for source in (*schedules, "unlisted")
        for doc_id in range(10)
    ]
    docs = make_df(spark, DOCS_SCHEMA, rows)
    schedules_df = make_df(spark, SCHEDULES_SCHEMA, list(schedules.items()))
    plan = curriculum.plan_curriculum(docs, schedules_df, budget=0.6).collect()

    def get_positions(source):
        return sorted(
            position
            for row in plan
            if row.source == source
            for position in row.positions
        )

    quantiles = [(n + 0.5) / 10 for n in range(10)]
    assert get_positions("flat") == pytest.approx(quantiles)
    assert get_positions("rising") == pytest.approx([math.sqrt(q) for q in quantiles])
    assert get_positions("late") == pytest.approx(
        [(1 + math.sqrt(q)) / 2 for q in quantiles]
    )
    assert get_positions("off") == get_positions("unlisted") == []


def test_skewed_source_mix_is_independent_of_partitioning(spark, cluster_like):
    sources = ["hot"] * 6 + ["B", "a", "é", "𝒳", "Ａ", None]
    rows = [
        (doc_id, sources[doc_id % 12], "w " * (doc_id % 17)) for doc_id in range(1200)
    ]
    docs = make_df(
        spark, DOCS_SCHEMA, [*rows, (2000, "", "tiny"), (2001, "void", None)]
    )
    plan = curriculum.plan_curriculum(docs, curriculum.assign_schedules(docs))
    assert_meets_targets(
        plan.withColumn("taken", col("size") * size("positions")).collect()
    )
    repartitioned_plan = curriculum.plan_curriculum(
        docs.repartition(3), curriculum.assign_schedules(docs)
    )
    assert_same_rows(repartitioned_plan, plan)


def test_training_order_handles_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS).withColumn(
        "source", lit(None).cast("string")
    )
    ordered_rows = curriculum.order_for_training(
        docs, curriculum.assign_schedules(docs), budget=5
    ).collect()
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    assert [row.pass_no for row in ordered_rows] == [0] * 8 + [1] * 8
    assert_same_rows(
        [(row.doc_id, row.text) for row in ordered_rows], EDGE_CASE_ROWS[3:] * 2
    )
    assert {(row.key, row.size) for row in ordered_rows} == {("mine", "mine")}


def test_handles_empty_input_and_rejects_negative_schedule_weights(spark):
    docs = make_df(spark, DOCS_SCHEMA, [(1, "a", "word")])
    assert curriculum.order_for_training(
        docs.limit(0), curriculum.assign_schedules(docs)
    ).isEmpty()
    with pytest.raises(PySparkException, match="not negative"):
        curriculum.plan_curriculum(
            docs, make_df(spark, SCHEDULES_SCHEMA, [("a", [1.0, -1.0])])
        )


def test_curriculum_mix_meets_targets_on_sample_data(spark, sample_dir):
    rows = curriculum.curriculum_mix(spark, sample_dir("sf0.01")).collect()
    assert len(rows) == 1000
    assert_meets_targets(rows)
