"""Predict the probability that a call is a set from its pre-call context or its post-call note.

Both models are trained on calls before a cutoff date and evaluated on calls from that date onward.
"""

from datetime import date

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    hour,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    weekday,
    when,
    zeroifnull,
)

from dialtally.domain import calls
from dialtally.models import logistic
from dialtally.operators.joins import lookup_join
from dialtally.sources.scratch import materialize
from dialtally.sources.tables import Tables

FIRST_HELD_OUT_DAY = date(2024, 3, 18)
# A prior standard deviation of 0.5 on agent log odds shrinks agents with few calls towards 0.
SKILL_PRECISION = 1 / 0.5**2

_WORD_OR_SYMBOL = r"[\p{L}\p{M}\p{N}]++|\p{S}"


def _hash_terms(rows: DataFrame, num_features: int, output_col: str) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=num_features, binary=True, inputCol="terms", outputCol=output_col
    )
    return hashing_tf.transform(rows)


def _add_context_features(rows: DataFrame) -> DataFrame:
    terms = expr("array('source=' || source, 'day=' || week_day, 'hour=' || call_hour)")
    return _hash_terms(rows.withColumn("terms", terms), 2**14, "features")


def _add_note_features(rows: DataFrame) -> DataFrame:
    # Normalize to unit length so that long notes do not dominate through word count alone.
    normalizer = Normalizer(inputCol="present", outputCol="features")
    return normalizer.transform(_hash_terms(rows, 2**16, "present"))


def set_propensity(
    call_log: DataFrame,
    login_aliases: DataFrame,
    holdout_start: date = FIRST_HELD_OUT_DAY,
) -> DataFrame:
    """Return ``call_id``, ``is_set`` and ``probability`` for calls from ``holdout_start`` onward.

    A logistic regression fits the effects of lead source, weekday and hour. Agent skill is added
    as a regularized offset estimated from the residuals. The number of agents grows with the data,
    so offsets are stored in a table instead of as model weights. Unseen agents get an offset of 0.
    """
    context_cols = ["source", "week_day", "call_hour"]
    deduplicated_calls = calls.latest_calls(
        calls.typed_calls(call_log), ["login", "call_ts", "source", "is_set"]
    )
    calls_df = materialize(
        calls.with_agent(
            deduplicated_calls.dropna(subset="call_ts"), login_aliases, call_log
        )
        .withColumns(
            {"call_day": col("call_ts").cast("date"), "call_hour": hour("call_ts")}
        )
        .withColumn("week_day", weekday("call_day"))
        .select("call_id", "call_day", "agent", "is_set", *context_cols)
    )
    train_df = calls_df.where(col("call_day") < holdout_start)
    label_counts = train_df.groupBy(*context_cols).agg(
        *logistic.outcome_counts("is_set")
    )
    with_log_odds = logistic.fit_log_odds(
        label_counts, _add_context_features, penalty=0.002
    )
    context_log_odds = materialize(
        with_log_odds(calls_df.select(*context_cols).distinct())
    )

    base_prob = logistic.probability(col("log_odds"))
    residual_sum = F.sum(col("is_set").cast("double") - base_prob)
    agent_offsets = materialize(
        lookup_join(train_df.dropna(subset="agent"), context_log_odds, context_cols)
        .groupBy("agent")
        .agg(
            (
                residual_sum / (F.sum(base_prob * (1 - base_prob)) + SKILL_PRECISION)
            ).alias("skill")
        )
    )
    holdout_df = lookup_join(
        calls_df.where(col("call_day") >= holdout_start), context_log_odds, context_cols
    )
    adjusted_prob = logistic.probability(col("log_odds") + zeroifnull("skill"))
    return lookup_join(holdout_df, agent_offsets, ["agent"]).select(
        "call_id", "is_set", adjusted_prob.alias("probability")
    )


def note_verdicts(
    call_log: DataFrame, holdout_start: date = FIRST_HELD_OUT_DAY
) -> DataFrame:
    """Predict the ``probability`` of a set using only the lowercased tokens of the full note.

    Among calls with a note, scores those with a blank bonus (null ``known_set``) and, for
    evaluation, those from ``holdout_start`` onward.
    """
    tokens = regexp_extract_all(lower("note"), lit(_WORD_OR_SYMBOL), 0)
    call_versions = calls.typed_calls(call_log).withColumns(
        {
            "terms": sort_array(array_distinct(tokens)),
            "known_set": when(col("bonus").isNotNull(), col("is_set")),
        }
    )
    calls_with_notes = materialize(
        calls.latest_calls(call_versions, ["call_day", "terms", "known_set"]).where(
            "call_day IS NOT NULL AND terms IS NOT NULL"
        )
    )
    is_train = (col("call_day") < holdout_start) & col("known_set").isNotNull()
    label_counts = (
        calls_with_notes.where(is_train)
        .groupBy("terms")
        .agg(*logistic.outcome_counts("known_set"))
    )
    with_log_odds = logistic.fit_log_odds(
        label_counts, _add_note_features, penalty=0.01
    )
    return with_log_odds(calls_with_notes.where(~is_train)).select(
        "call_id",
        "known_set",
        logistic.probability(col("log_odds")).alias("probability"),
    )


def set_propensity_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict sets from agent, call time and lead source, and publish the scores and metrics."""
    tables = Tables.in_folder(spark, data_dir)
    predictions = set_propensity(tables.call_log, tables.login_aliases)
    return logistic.publish_with_metrics(
        predictions, "is_set", "probability", "set_propensity", output_dir
    )


def blank_bonus_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict from notes whether blank-bonus calls were sets, and publish scores and metrics."""
    predictions = note_verdicts(Tables.in_folder(spark, data_dir).call_log)
    return logistic.publish_with_metrics(
        predictions, "known_set", "probability", "note_verdicts", output_dir
    )
