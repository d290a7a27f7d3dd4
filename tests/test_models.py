"""Test the ML models for holdout accuracy and invariance to inputs that must not affect them."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, expr, lit, when

from dialtally.domain.calls import with_call_time
from dialtally.models import anomalies, attrition, forecast, set_chance, work_styles
from dialtally.period import DEFAULT_PERIOD
from dialtally.sources.reports import read_published
from dialtally.sources.tables import SCHEMAS, Tables, read_table
from tests.building import make_df
from tests.comparing import assert_same_rows, run_query


def auc(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def log_loss(labels: pd.Series, scores) -> float:
    return -np.log(np.where(labels, scores, 1 - scores)).mean()


def test_propensity_beats_base_rate_and_publishes_metrics(spark, sample_dir, tmp_path):
    data_dir = sample_dir("sf0.01")
    result = set_chance.set_propensity_model(spark, data_dir, str(tmp_path))
    holdout_sql = "SELECT call_id, is_set FROM calls WHERE call_day >= '2024-03-18'"
    assert_same_rows(
        result.drop("probability"),
        run_query(holdout_sql, data_dir, calls="latest_calls"),
    )
    base_rate_sql = (
        "SELECT avg(CAST(is_set AS INT)) FROM calls WHERE call_day < '2024-03-18'"
    )
    [(base_rate,)] = run_query(base_rate_sql, data_dir, calls="latest_calls")
    scored = result.toPandas()
    metrics = auc(scored.is_set, scored.probability), log_loss(
        scored.is_set, scored.probability
    )
    assert metrics[0] >= 0.60 and metrics[1] < log_loss(scored.is_set, base_rate)
    report = read_published(spark, str(tmp_path / "set_propensity_quality")).first()
    assert (report.auc, report.log_loss) == pytest.approx(metrics, abs=1e-3)


def test_propensity_has_no_label_leakage_and_is_case_insensitive(spark, awkward_dir):
    tables = Tables.in_folder(spark, awkward_dir)
    latest_call_day = expr("max_by(call_day, logged_at) OVER (PARTITION BY call_id)")
    is_holdout = latest_call_day >= set_chance.FIRST_HELD_OUT_DAY
    modified_log = with_call_time(tables.call_log).withColumns(
        {
            "bonus": when(~is_holdout, col("bonus")),
            "note": lit("booked"),
            "caller": F.upper("caller"),
            "lead_source": F.upper("lead_source"),
        }
    )
    before, after = (
        dict(
            set_chance.set_propensity(log, tables.login_aliases)
            .drop("is_set")
            .collect()
        )
        for log in (tables.call_log, modified_log)
    )
    assert after == pytest.approx(before, abs=1e-9)
    assert all(0 < probability < 1 for probability in before.values())


def test_note_classifier_separates_sets_from_other_calls(spark, sample_dir, tmp_path):
    data_dir = sample_dir("sf0.01")
    result = set_chance.blank_bonus_classifier(spark, data_dir, str(tmp_path))
    expected_sql = """SELECT call_id, CASE WHEN bonus IS NOT NULL THEN is_set END FROM calls
        WHERE note IS NOT NULL AND call_day IS NOT NULL
            AND (bonus IS NULL OR call_day >= '2024-03-18')"""
    assert_same_rows(
        result.drop("probability"),
        run_query(expected_sql, data_dir, calls="latest_calls"),
    )
    labeled = result.dropna().toPandas()
    holdout_auc = auc(labeled.known_set, labeled.probability)
    assert holdout_auc >= 0.75
    report = read_published(spark, str(tmp_path / "note_verdicts_quality")).first()
    assert (report.scored_rows, report.auc) == (
        len(labeled),
        pytest.approx(holdout_auc, abs=1e-3),
    )


def test_note_classifier_is_case_insensitive_and_does_not_truncate(spark):
    # The notes are synthetic test data.
    examples = [("visite réservée", "$5.00"), ("hung up", "$0.00")] * 20
    unlabeled = [
        "RÉSERVÉE",
        "réservée",
        "er " * 10_000 + "réservée",
        "er " * 10_000 + "hung",
        "",
        "雨",
    ]
    rows = [
        (n, "3/1/2024 9:00", None, bonus, None, None, note, datetime(2024, 3, 1))
        for n, (note, bonus) in enumerate(
            [*((note, None) for note in unlabeled), *examples]
        )
    ]
    predictions = set_chance.note_verdicts(make_df(spark, SCHEMAS["call_log"], rows))
    upper, lower, long_positive, long_negative, empty, out_of_vocab = (
        r[2] for r in sorted(predictions.collect())
    )
    assert upper == lower and long_negative < empty == out_of_vocab < long_positive


def test_attrition_risk_meets_auc_threshold(spark, sample_dir, tmp_path):
    result = attrition.agent_attrition_risk(
        spark, sample_dir("sf0.1"), output_dir=str(tmp_path)
    )
    expected_sql = """SELECT email, count(*) FILTER (work_day BETWEEN '2024-03-18' AND '2024-03-24') = 0
        FROM days GROUP BY email HAVING bool_or(work_day BETWEEN '2024-03-04' AND '2024-03-10')"""
    assert_same_rows(
        result.drop("risk"),
        run_query(expected_sql, sample_dir("sf0.1"), days="latest_days"),
    )
    scored = result.toPandas()
    assert auc(scored.has_left, scored.risk) >= 0.70
    assert (
        read_published(spark, str(tmp_path / "attrition_risk_quality")).first().auc
        >= 0.70
    )


def test_attrition_risk_ignores_data_after_cutoff(spark, awkward_dir):
    states = read_table(spark, awkward_dir, "agent_states")
    full_scores, truncated_scores = (
        dict(attrition.attrition_risk(df).drop("has_left").collect())
        for df in (states, states.where("work_day <= '2024/03/10'"))
    )
    assert truncated_scores == pytest.approx(full_scores, abs=1e-9)
    assert 0 < full_scores["edge@a.test"] < 1


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_work_styles_have_low_within_cluster_variance(spark, sample_dir, scale):
    result = work_styles.agent_work_styles(spark, sample_dir(scale))
    state_totals_sql = f"""SELECT email, {', '.join(f'sum({s}_seconds)' for s in work_styles.STYLE_STATES)}
        FROM states WHERE email IS NOT NULL GROUP BY email HAVING sum(calling_seconds) > 0"""
    expected_shares = [
        (email, *((duration or 0) / sum(filter(None, seconds)) for duration in seconds))
        for email, *seconds in run_query(
            state_totals_sql, sample_dir(scale), states="typed_states"
        )
    ]
    assert_same_rows(result.drop("work_style"), expected_shares)
    clustered = result.toPandas()
    points = clustered[list(work_styles.SHARE_COLUMNS)].to_numpy()
    centroids = np.array(
        [points[clustered.work_style == style].mean(axis=0) for style in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clustered.work_style).mean() >= 0.98
    inertia = ((points - centroids[clustered.work_style]) ** 2).sum()
    assert inertia <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_recovers_four_distinct_work_styles_despite_edge_case_rows(spark):
    def make_state_row(email, on_call, ready, after_call_work=None):
        durations = (after_call_work, None, "junk", on_call, ready, None)
        return (email, None, None, None, None, *durations, datetime(2024, 3, 1))

    rows = [
        make_state_row(f"{style}-{n}", f"{3 * style}:{n}:00", f"{9 - 3 * style}:00:00")
        for style in range(4)
        for n in range(5)
    ]
    edge_cases = [
        rows[0],
        make_state_row(None, "1:0:0", None),
        make_state_row("never calls", "--", None, "1:0:0"),
    ]
    shares = work_styles.compute_time_shares(
        make_df(spark, SCHEMAS["agent_states"], rows + edge_cases)
    )
    clustered = work_styles.with_work_style(shares).select("email", "work_style")
    assert_same_rows(clustered, [(row[0], int(row[0][0])) for row in rows])


def test_identical_shares_get_same_work_style(spark):
    schema = ", ".join(f"{name} double" for name in work_styles.SHARE_COLUMNS)
    clustered = work_styles.with_work_style(
        make_df(spark, schema, [(0.5, 0.5, 0.0, 0.0)] * 2)
    )
    assert [row.work_style for row in clustered.collect()] == [0, 0]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir, scale):
    daily_sets_sql = """SELECT coalesce(team, '(none)'), activity_day, sum(a.sets)
        FROM activity AS a LEFT JOIN totals USING (agent) GROUP BY ALL HAVING sum(a.sets) > 0"""
    rows = run_query(
        daily_sets_sql,
        sample_dir(scale),
        activity="agent_daily_activity",
        totals="agent_totals",
    )
    sets = {(team, day): n for team, day, n in rows}
    teams = {team for team, day in sets if date(2024, 2, 5) <= day <= date(2024, 3, 24)}
    forecast_keys = [
        (team, date(2024, 3, day)) for team in teams for day in range(25, 32)
    ]
    result = forecast.team_sets_forecast(spark, sample_dir(scale)).collect()
    assert_same_rows(
        [(*row[:2], row[3]) for row in result],
        [(*k, sets.get(k, 0)) for k in forecast_keys],
    )
    last_week = [
        sets.get((row.team, row.forecast_day - timedelta(7)), 0) for row in result
    ]
    naive_error = sum(abs(row.actual_sets - n) for row, n in zip(result, last_week))
    assert (
        sum(abs(row.actual_sets - row.forecast_sets) for row in result)
        < 0.95 * naive_error
    )
    assert min(row.forecast_sets for row in result) >= 0


def test_forecast_repeats_stable_weekly_pattern_and_ignores_future_data(spark):
    def get_seasonal_sets(day):
        return 10 - day.weekday()

    days = [forecast.HISTORY.start + timedelta(n) for n in range(56)]
    rows = [
        ("steady", day, get_seasonal_sets(day) if day <= forecast.HISTORY.end else 99)
        for day in days
    ]
    daily = make_df(
        spark, "team string, call_day date, sets long", [*rows, ("new", days[-1], 5)]
    )
    assert_same_rows(
        forecast.forecast_week(daily, forecast.HISTORY),
        [("steady", day, float(get_seasonal_sets(day)), 99) for day in days[-7:]],
    )


def test_injected_anomalies_are_flagged_on_expected_measure(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    typical_agents_sql = """SELECT agent FROM totals WHERE least(dials, contacts, calling_seconds) > 0
        ORDER BY abs(sets - (SELECT median(sets) FROM totals)), agent LIMIT 2"""
    (sets_outlier,), (hangup_outlier,) = run_query(
        typical_agents_sql, data_dir, totals="agent_totals"
    )
    baseline = Tables.in_folder(spark, data_dir)
    copies = array_repeat(
        lit(0), when(F.lower("caller") == sets_outlier, 30).otherwise(1)
    )
    hung_up = when(col("email").startswith(f"{hangup_outlier}@"), 90_000).otherwise(
        col("n_hung_up")
    )
    overrides = {
        "call_log": baseline.call_log.withColumn("copy", explode(copies)),
        "dial_counts": baseline.dial_counts.withColumn("n_hung_up", hung_up),
    }
    tables = Tables(
        lambda name: overrides[name] if name in overrides else getattr(baseline, name)
    )
    scores = anomalies.compute_anomaly_scores(
        anomalies.compute_behaviour_measures(tables, DEFAULT_PERIOD)
    )
    by_agent = scores.toPandas().set_index("agent", verify_integrity=True)
    assert (
        by_agent.flagged[[sets_outlier, hangup_outlier]].all()
        and by_agent.flagged.mean() < 0.15
    )
    assert (
        by_agent.anomaly_score.rank(pct=True)[[sets_outlier, hangup_outlier]].min()
        > 0.9
    )
    assert by_agent.oddest_measure[sets_outlier].startswith("sets_per_")
    assert (
        "dial" in by_agent.oddest_measure[hangup_outlier]
        or by_agent.oddest_measure[hangup_outlier] == "outcome_mix"
    )


def test_small_sample_is_not_flagged_and_missing_measure_scores_zero(spark):
    inliers = [(f"usual {n}", 9, {"rate": (n / 10, 0.0)}) for n in range(-10, 11)]
    outliers = [
        ("solid", 900, {"rate": (5.0, 0.01)}),
        ("thin", 1, {"rate": (5.0, 4.0)}),
    ]
    schema = "agent string, sets long, measures map<string, struct<value: double, noise: double>>"
    scores = anomalies.compute_anomaly_scores(
        make_df(spark, schema, [*inliers, *outliers, ("", 0, {"rate": None})])
    )
    by_agent = {row.agent: row for row in scores.collect()}
    assert [agent for agent, row in by_agent.items() if row.flagged] == ["solid"]
    assert by_agent[""] == ("", 0, 0, 0.0, None, None, False)


def test_every_agent_gets_finite_anomaly_score_despite_edge_case_rows(
    spark, awkward_dir
):
    scores = anomalies.suspicious_agent_patterns(spark, awkward_dir)
    all_agents = run_query(
        "SELECT agent, sets FROM totals", awkward_dir, totals="agent_totals"
    )
    assert_same_rows(scores.select("agent", "sets"), all_agents)
    assert np.isfinite(scores.toPandas().anomaly_score).all()
