"""Validate sketches, samples and iterative fits against exact or brute-force results."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import expr

from dialtally.models import expected_sets, ratings, sketches
from dialtally.plans import bonuses
from dialtally.sources.tables import Tables
from tests.building import make_df
from tests.comparing import assert_same_rows, run_query

TOTALS_SCHEMA = (
    "agent string, dials long, contacts long, sets long, calling_seconds long"
)


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward_dir, sample_dir):
    return awkward_dir if request.param == "awkward" else sample_dir(request.param)


def test_lead_reach_is_within_five_percent(spark, data_dir):
    exact = run_query(
        """
        WITH seen AS (SELECT * FROM calls WHERE lead_id IS NOT NULL AND call_day IS NOT NULL),
        days AS (
            SELECT source, call_day, count(*) AS n, count(DISTINCT lead_id) AS leads
            FROM seen GROUP BY ALL
        )
        SELECT d.*, count(DISTINCT s.lead_id)
        FROM days AS d
        JOIN seen AS s ON s.source = d.source AND d.call_day - s.call_day BETWEEN 0 AND 27
        GROUP BY ALL
        """,
        data_dir,
        calls="typed_calls",
    )
    estimated = sketches.approx_lead_reach(spark, data_dir).collect()
    for estimated_row, exact_row in zip(sorted(estimated), sorted(exact), strict=True):
        assert estimated_row[:3] == exact_row[:3]
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=3)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = run_query(
        """
        SELECT CAST(date_trunc('week', work_day) AS DATE), name[:-9], list(seconds)
        FROM (SELECT * EXCLUDE (calling_seconds) FROM states WHERE work_day IS NOT NULL)
        UNPIVOT (seconds FOR name IN (COLUMNS('_seconds')))
        GROUP BY ALL
        """,
        data_dir,
        states="typed_states",
    )
    estimated = sketches.approx_state_time_quantiles(spark, data_dir).collect()
    for row, (week, state, values) in zip(
        sorted(estimated), sorted(exact), strict=True
    ):
        assert row[:3] == (week, state, len(values))
        for probability, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in values
            assert np.mean(np.array(values) < estimate) <= probability + 0.005
            assert np.mean(np.array(values) <= estimate) >= probability - 0.005


def test_finds_all_frequent_leads_and_excludes_rare_leads(spark, data_dir):
    query = (
        "SELECT lead_id, count(*) FROM call_log WHERE lead_id IS NOT NULL GROUP BY ALL"
    )
    exact = dict(run_query(query, data_dir))
    error_bound = 0.0005 * sum(exact.values())
    estimated = dict(sketches.approx_most_called_leads(spark, data_dir).collect())
    assert {lead for lead, calls in exact.items() if calls >= 2 * error_bound} <= set(
        estimated
    )
    assert all(
        exact[lead] >= error_bound >= abs(calls - exact[lead])
        for lead, calls in estimated.items()
    )


def test_frequency_thresholds_hold_after_merging_many_sketches(spark):
    lead_id = expr(
        "CASE WHEN id % 1000 = 0 THEN -1 WHEN id % 2001 = 1 THEN -2 ELSE id END"
    )
    frequent_df = sketches.find_frequent_leads(
        spark.range(0, 3_000_000, 1, 40).select(lead_id.alias("lead_id"))
    )
    assert dict(frequent_df.collect()) == {-1: pytest.approx(3000, abs=1500)}


def brute_force_ratings(data_dir, num_iterations):
    query = "SELECT agent, source, is_set FROM calls WHERE agent IS NOT NULL"
    rows = run_query(query, data_dir, calls="typed_calls")
    calls = Counter(agent for agent, _, _ in rows)
    sets = Counter(agent for agent, _, is_set in rows if is_set)
    source_sets = Counter(source for _, source, is_set in rows if is_set)
    rating = dict.fromkeys(calls, 1.0)
    for _ in range(num_iterations):
        weighted_calls, expected = defaultdict(float), defaultdict(float)
        for agent, source, _ in rows:
            weighted_calls[source] += rating[agent]
        for agent, source, _ in rows:
            expected[agent] += source_sets[source] / weighted_calls[source]
        rating = {agent: (sets[agent] + 1) / (expected[agent] + 1) for agent in calls}
    return [
        (agent, calls[agent], sets[agent], expected[agent], rating[agent])
        for agent in calls
    ]


def test_ratings_match_brute_force(spark, awkward_dir):
    ratings_df = ratings.lead_mix_adjusted_rating(spark, awkward_dir)
    assert_same_rows(ratings_df, brute_force_ratings(awkward_dir, 20))


def test_ratings_with_too_many_sources_to_inline(spark, cluster_like, awkward_dir):
    tables = Tables.in_folder(spark, awkward_dir)
    ratings_df = ratings.fit_adjusted_ratings(
        tables.call_log, tables.login_aliases, passes=3, few_sources=2
    )
    assert_same_rows(ratings_df, brute_force_ratings(awkward_dir, 3))


def brute_force_fit(agents):
    active_agents = [row for row in agents if min(row[1:]) > 0]
    design_matrix = np.log(
        [
            (np.e, dials, contacts, s / 3600)
            for _, dials, contacts, _, s in active_agents
        ]
    )
    coefficients = np.linalg.lstsq(
        design_matrix, np.log([row[3] for row in active_agents]), rcond=1e-10
    )[0]
    predictions = np.exp(design_matrix @ coefficients).tolist()
    return [
        (row[0], row[3], predicted, row[3] / predicted)
        for row, predicted in zip(active_agents, predictions)
    ]


def test_expected_sets_match_direct_least_squares_fit(spark, awkward_dir):
    query = "SELECT agent, dials, contacts, sets, calling_seconds FROM totals"
    agents = run_query(query, awkward_dir, totals="agent_totals")
    assert_same_rows(
        expected_sets.expected_sets_model(spark, awkward_dir), brute_force_fit(agents)
    )


@pytest.mark.parametrize(
    "agents",
    [
        [("a", 9, 3, 2, 100), ("idle", 9, 3, 2, 0)],
        [("a", 9, 3, 2, 100), ("b", 20, 4, 7, 900)],
        [(str(n), 7, 3, n, 1000) for n in range(1, 30)],
        [(str(n), 10 * n, n, 1 + n % 5, 360 * n) for n in range(1, 30)],
    ],
    ids=["one agent", "two agents", "constant inputs", "collinear inputs"],
)
def test_expected_sets_on_degenerate_inputs(spark, agents):
    fitted_df = expected_sets.fit_expected_sets(make_df(spark, TOTALS_SCHEMA, agents))
    assert_same_rows(fitted_df, brute_force_fit(agents))


def test_intervals_match_larger_reference_bootstrap(spark, sample_dir):
    query = """SELECT agent, list(sets), list(calling_seconds) FROM activity
        WHERE calling_seconds > 0 GROUP BY agent HAVING count(*) >= 10"""
    agents = run_query(query, sample_dir("sf0.01"), activity="agent_daily_activity")
    intervals = expected_sets.sets_per_hour_intervals(
        spark, sample_dir("sf0.01")
    ).collect()
    rng = np.random.default_rng(5)
    within_tolerance = []
    for row, (agent, sets, seconds) in zip(
        sorted(intervals), sorted(agents), strict=True
    ):
        assert row[:3] == (agent, len(sets), sum(sets) * 3600 / sum(seconds))
        resample_counts = rng.multinomial(
            len(sets), [1 / len(sets)] * len(sets), size=10_000
        )
        rates = resample_counts @ sets * 3600 / (resample_counts @ seconds)
        low_min, low_max, high_min, high_max = np.quantile(
            rates, [0.005, 0.06, 0.94, 0.995]
        )
        within_tolerance.append(
            low_min <= row.rate_low <= low_max and high_min <= row.rate_high <= high_max
        )
    assert np.mean(within_tolerance) > 0.97


def test_intervals_are_deterministic_and_zero_without_sets(spark):
    daily_rows = [
        *(("busy", n % 4, 1000 + n) for n in range(12)),
        *(("luckless", 0, 1000) for _ in range(10)),
        *(("new", 1, 1000 * min(n, 1)) for n in range(10)),
    ]
    schema = "agent string, sets long, calling_seconds long"
    result, reversed_input_result = (
        sorted(
            expected_sets.bootstrap_rate_intervals(
                make_df(spark, schema, rows)
            ).collect()
        )
        for rows in (daily_rows, daily_rows[::-1])
    )
    assert result == reversed_input_result
    assert result[0].rate_low < result[0].sets_per_hour < result[0].rate_high
    assert result[1:] == [("luckless", 10, 0.0, 0.0, 0.0)]


def test_review_sample_draws_up_to_three_per_group_uniformly(spark, data_dir):
    query = """SELECT agent, CAST(date_trunc('week', call_day) AS DATE), list_sort(list(call_id))
        FROM calls WHERE is_set AND agent IS NOT NULL AND call_day IS NOT NULL GROUP BY ALL"""
    groups = {
        (a, week): ids
        for a, week, ids in run_query(query, data_dir, calls="latest_calls")
    }
    sample = bonuses.call_review_sample(spark, data_dir).collect()
    assert len({row.call_id for row in sample}) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        key: min(len(v), 3) for key, v in groups.items()
    }
    positions = []
    for row in sample:
        ids = groups[row.agent, row.week_start]
        assert (row.group_sets, row.weight) == (len(ids), len(ids) / min(len(ids), 3))
        positions.append((ids.index(row.call_id) + 0.5) / len(ids))
    assert np.mean(positions) == pytest.approx(0.5, abs=len(positions) ** -0.5)


def test_review_sample_is_independent_of_row_order(spark):
    sets = [(n, f"agent{n % 3}", date(2024, 3, 4)) for n in range(100)]
    schema = "call_id long, agent string, call_day date"
    assert_same_rows(
        bonuses.sample_for_review(make_df(spark, schema, sets)),
        bonuses.sample_for_review(
            make_df(spark, schema, random.Random(6).sample(sets, 100))
        ),
    )
