"""Test the generic operators against brute-force references, on skewed data with one hot key."""

import itertools
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lag,
    last,
    spark_partition_id,
    when,
)

from dialtally.operators import (
    aggregates,
    columns,
    graphs,
    joins,
    ordered,
    ranking,
    similarity,
)
from dialtally.operators.pairing import pair_by_value_order
from dialtally.operators.similarity import find_nearest_in_block, join_within_one_edit
from tests.building import make_df, settings
from tests.comparing import assert_same_rows, edit_distance, get_executed_plan


@pytest.fixture
def skewed(spark):
    """Return 9,000 rows in 12 partitions: a third each with key 0, null keys and uniform keys."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 200)
    return spark.range(0, 9000, 1, 12).select("id", key.alias("key"))


def test_row_total_handles_many_columns_with_special_characters(spark):
    names = [f"n.{n} [`x`]" for n in range(1500)]
    exprs = (
        f"nullif({n}L, 7L) AS {columns.quoted(name)}" for n, name in enumerate(names)
    )
    wide_df = spark.range(1).selectExpr(*exprs)
    totals = wide_df.select(aggregates.row_total(names), aggregates.row_total([]))
    assert tuple(totals.first()) == (sum(range(1500)) - 7, 0)


def test_null_keys_are_dropped_and_null_sums_are_zero(spark):
    df = make_df(
        spark, "key string, n long", [("a", None), ("b", 2), ("b", 3), (None, 4)]
    )
    assert_same_rows(aggregates.sum_per_key(df, ["key"], ["n"]), [("a", 0), ("b", 5)])
    assert_same_rows(
        aggregates.count_per_key(df, ["key"], "rows"), [("a", 1), ("b", 2)]
    )


def test_only_all_null_columns_are_dropped(spark):
    df = make_df(
        spark,
        "name string, `a.b` int, zeros int",
        [(None, None, 0), (None, None, None)],
    )
    pruned = columns.drop_null_columns(df, columns.numeric_column_names(df))
    assert pruned.columns == ["name", "zeros"]
    assert_same_rows(pruned, [(None, 0), (None, None)])


def test_small_lookup_is_broadcast(spark, skewed):
    joined = joins.lookup_join(skewed, spark.range(100).toDF("key"), ["key"])
    assert "BroadcastHashJoin" in get_executed_plan(joined)


def test_large_lookup_join_salts_hot_and_null_keys(spark, cluster_like, skewed):
    lookup = spark.range(100).selectExpr("CAST(id AS int) AS key", "-id AS value")
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined = joins.lookup_join(skewed, lookup, ["key"], rows_per_salt=250)
        assert_same_rows(joined, skewed.join(lookup, "key", "left"))
        partition_sizes = joined.groupBy(spark_partition_id()).count().collect()
    assert max(count for _, count in partition_sizes) < 1500


def test_skew_join_optimization_applies_to_every_chained_join(
    spark, cluster_like, skewed
):
    keys = spark.range(200).toDF("key")
    aggressive_skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, aggressive_skew_conf):
        joined = joins.matching_pairs(
            joins.matching_pairs(skewed, keys, ["key"]), keys, ["key"]
        )
        assert len(joined.collect()) == 6000
        assert get_executed_plan(joined).count("SortMergeJoin(skew=true)") == 2


def test_split_outer_join_matches_full_outer_join(spark, cluster_like, skewed):
    right = make_df(
        spark, "key long, tag string", [(0, "a"), (0, "b"), (None, "c"), (999, "d")]
    )
    joined = joins.pairs_and_leftovers(skewed, right, ["key"])
    assert "FullOuter" not in get_executed_plan(joined)
    assert_same_rows(joined, skewed.join(right, "key", "full"))


@pytest.mark.parametrize(
    ("join", "how"),
    [(joins.matching_pairs, "inner"), (joins.pairs_and_leftovers, "full")],
)
def test_hot_key_on_both_sides_is_spread_across_partitions(spark, join, how):
    def make_skewed_df(name, size):
        key = when(col("id") < 3000, 0).when(col("id") % 10 > 0, col("id"))
        return spark.range(size).select(key.alias("key"), (col("id") % 2).alias(name))

    left = make_skewed_df("a", 6000)
    right = make_skewed_df("b", 7000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = join(left, right, ["key"])
        partition_sizes = [
            count for _, count in joined.groupBy(spark_partition_id()).count().collect()
        ]
        expected = left.join(right, "key", how)
        assert_same_rows(
            *(df.groupBy("key", "a", "b").count() for df in (joined, expected))
        )
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_previous_row_matches_lag_across_partitions(cluster_like, skewed):
    window = Window.partitionBy("key").orderBy("id")
    assert_same_rows(
        ordered.with_previous_row(skewed, ["key"], ["id"], ["id"]).select(
            "id", "previous.id"
        ),
        skewed.select("id", lag("id").over(window)),
    )


def test_forward_fill_spans_all_null_chunks(spark):
    value = when(col("id") % 97 == 50, col("id"))
    lines = spark.range(-300, 700).select(
        "id", (col("id") % 2).alias("file"), value.alias("v")
    )
    last_non_null = last("v", ignorenulls=True).over(
        Window.partitionBy("file").orderBy("id")
    )
    filled = ordered.forward_fill(
        lines.repartition(5), "v", ["file"], "id", chunk_size=7
    )
    assert_same_rows(filled, lines.withColumn("v", last_non_null))


def test_row_numbers_are_consecutive_despite_ties(cluster_like, skewed):
    ranked = sorted(ranking.with_row_number(skewed, [desc_nulls_last("key")]).collect())
    keys = [-1 if row.key is None else row.key for row in ranked]
    assert [row.place for row in ranked] == list(range(1, 9001))
    assert keys == sorted(keys, reverse=True)


def test_medians_are_exact_for_odd_even_and_tied_groups(spark, cluster_like):
    rng = random.Random(1)
    groups = {
        size: [rng.randrange(40) for _ in range(size)] for size in [*range(1, 12), 900]
    }
    df = make_df(
        spark, "g int, v int", [(g, v) for g, values in groups.items() for v in values]
    )
    medians = ranking.compute_medians(
        ranking.compute_value_distribution(df, ["g"], "v"), ["g"], "v", "median"
    )
    assert dict(medians.collect()) == {
        g: statistics.median(v) for g, v in groups.items()
    }


def test_long_chains_resolve_and_cycles_stay_unresolved(spark):
    edges = {n: n + 1 for n in range(70)} | {
        100: 101,
        101: 102,
        102: 100,
        103: 100,
        7: 7,
    }
    chains = graphs.resolve_chains(
        make_df(spark, "node int, target int", list(edges.items()))
    )
    actual = {
        row.node: (row.target, row.hops) if row.ended else None
        for row in chains.collect()
    }
    expected = {n: (7, 7 - n) if n <= 7 else (70, 70 - n) for n in range(70)}
    assert actual == expected | dict.fromkeys([100, 101, 102, 103])


def test_connected_components_match_naive_union_find(spark):
    rng = random.Random(2)
    edges = [
        *itertools.pairwise(rng.sample(range(60), 60)),
        *((300, leaf) for leaf in range(100, 200)),
        *((rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(90)),
        (700, 700),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    roots = graphs.connected_components(make_df(spark, "a int, b int", edges))
    assert_same_rows(
        roots, [(n, min(nodes)) for n, nodes in components.items() if n != min(nodes)]
    )


def test_fuzzy_join_finds_all_pairs_within_one_edit(spark):
    texts = [
        "".join(t) for size in range(5) for t in itertools.product("aX😀", repeat=size)
    ]
    left, right = (
        make_df(spark, f"{name} string", [(t,) for t in texts]) for name in "ab"
    )
    pairs = ((a, b, edit_distance(a, b)) for a in texts for b in texts)
    assert_same_rows(
        join_within_one_edit(left, right, "a", "b"), [p for p in pairs if p[2] <= 1]
    )


@pytest.mark.parametrize(
    "search",
    [
        lambda probes, candidates: join_within_one_edit(
            probes.drop("block"), candidates, "probe_text", "candidate_text"
        ),
        lambda probes, candidates: similarity.find_nearest_within_edits(
            probes, candidates, edits=1, count=3
        ),
        lambda probes, candidates: similarity.sharing_a_subsequence(
            probes, candidates, edits=1, count=3
        ),
    ],
    ids=["all_pairs", "nearest", "subsequences"],
)
def test_exploded_variants_of_small_inputs_are_not_broadcast(spark, search):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=10)) for _ in range(300)
    ]

    def make_texts_df(role, suffix):
        rows = [(n, text + suffix, 1) for n, text in enumerate(texts)]
        return make_df(spark, f"{role} int, {role}_text string, block int", rows)

    # Both inputs are below this broadcast threshold, but their exploded variants far exceed it.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        matches = search(make_texts_df("probe", "0"), make_texts_df("candidate", ""))
        matches = matches.select("probe", "candidate", "distance")
        assert_same_rows(matches, [(n, n, 1) for n in range(len(texts))])
        assert "Broadcast" not in get_executed_plan(matches)


@pytest.mark.parametrize("crowded", [10_000, 10], ids=["tiles", "subsequences"])
def test_nearest_neighbors_in_large_block_match_brute_force(spark, crowded):
    rng = random.Random(3)
    texts = sorted(
        {"".join(rng.choices("abc", k=rng.randrange(20))) for _ in range(900)}
    )
    probes = texts[::9]
    candidates = [text for n, text in enumerate(texts) if n % 10]
    neighbors = find_nearest_in_block(
        make_df(
            spark,
            "probe string, probe_text string, block int",
            [(t, t, 1) for t in probes],
        ),
        make_df(
            spark,
            "candidate string, candidate_text string, block int",
            [*((t, t, 1) for t in candidates), (probes[0], probes[0], 2)],
        ),
        count=3,
        crowded=crowded,
        tile_size=100,
    ).collect()
    assert len(neighbors) < len(probes) * len(candidates) / 10
    for probe in probes:
        actual = sorted(
            {(row.distance, row.candidate) for row in neighbors if row.probe == probe}
        )
        assert (
            actual[:3] == sorted((edit_distance(probe, c), c) for c in candidates)[:3]
        )


def test_dissimilar_names_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(5)
    original_search = similarity.sharing_a_subsequence
    pair_counts = []

    def make_names_df(role, size):
        texts = {
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(size)
        }
        return make_df(
            spark,
            f"{role} string, {role}_text string, block int",
            [(t, t, 1) for t in texts],
        )

    def search_spy(*args):
        pair_counts[-1] += original_search(*args).count()
        return original_search(*args)

    monkeypatch.setattr(similarity, "sharing_a_subsequence", search_spy)
    for size in (1_200, 9_600):
        pair_counts.append(0)
        neighbors = find_nearest_in_block(
            make_names_df("probe", size), make_names_df("candidate", size), count=3
        )
        assert neighbors.groupBy("probe").count().where("count >= 3").count() == size
    assert (
        pair_counts[1] < 24 * pair_counts[0] and pair_counts[1] < 9_600**2 / 10
    ), pair_counts


def test_pairing_is_complete_one_to_one_and_order_preserving(spark):
    rng = random.Random(4)
    sizes = [(1, 1), (1, 6), (6, 1), (4, 4), (3, 7), (0, 2), (150, 40), (90, 90)]
    ids = itertools.count()
    left, right = (
        [
            (key, next(ids), rng.random())
            for key, n in enumerate(side_sizes)
            for _ in range(n)
        ]
        for side_sizes in zip(*sizes)
    )
    schema = "key int, id int, figure double"
    result = pair_by_value_order(
        make_df(spark, schema, left), make_df(spark, schema, right)
    )
    by_id = {row[1]: row for row in left + right}
    pairs = defaultdict(list)
    for left_id, right_id, candidate_count in result.collect():
        (key, _, left_value), (right_key, _, right_value) = by_id.pop(
            left_id
        ), by_id.pop(right_id)
        assert key == right_key and candidate_count == max(sizes[key])
        pairs[key].append((left_value, right_value))
    for key, size in enumerate(sizes):
        right_values = [right_value for _, right_value in sorted(pairs[key])]
        assert len(right_values) == min(size) and right_values == sorted(right_values)
    ((left_value, right_value),) = pairs[1]
    assert right_value == min(
        (v for key, _, v in right if key == 1), key=lambda v: abs(v - left_value)
    )


def test_pairing_is_independent_of_partition_count(spark, cluster_like):
    large_df = spark.range(20_000).selectExpr(
        "0 AS key", "id", "CAST(id AS double) AS figure"
    )
    values = [6.0, 6.2, 6.4, 9_999.6, 15_000.5, 30_000.0, 40_000.0]
    small_df = make_df(
        spark,
        "key int, id long, figure double",
        [(0, *item) for item in enumerate(values)],
    )
    expected_ids = [6, 7, 8, 10_000, 15_000, 19_998, 19_999]
    for num_partitions in ("1", "40"):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            assert_same_rows(
                pair_by_value_order(small_df, large_df).drop("rivals"),
                list(enumerate(expected_ids)),
            )
