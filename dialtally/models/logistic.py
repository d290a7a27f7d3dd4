"""Training and evaluation of binary classifiers."""

import logging
import math
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    when,
    zeroifnull,
)

from dialtally.functions.numbers import ratio
from dialtally.operators.aggregates import total, sum_columns
from dialtally.operators.ordered import preceding_rows_window
from dialtally.sources.reports import publish
from dialtally.sources.scratch import materialize, resolve_output_path

logger = logging.getLogger(__name__)

# Log odds are clipped to this bound so that no probability is exactly 0 or 1.
_MAX_LOG_ODDS = 15.0
_AUC_DIGITS = 4


def outcome_counts(label_col: str) -> list[Column]:
    """Return aggregates that count the ``positives`` and ``negatives`` of a boolean column."""
    return [
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    ]


def probability(log_odds: Column) -> Column:
    """Convert log odds to a probability strictly between 0 and 1."""
    return 1 / (
        1 + exp(-least(greatest(log_odds, lit(-_MAX_LOG_ODDS)), lit(_MAX_LOG_ODDS)))
    )


def fit_log_odds(
    label_counts: DataFrame, featurize: Callable[[DataFrame], DataFrame], penalty: float
) -> Callable[[DataFrame], DataFrame]:
    """Fit a ridge logistic regression and return a function that adds a ``log_odds`` column.

    ``label_counts`` has one row per distinct input with its ``outcome_counts``, so the optimizer
    scans far fewer rows than there are observations. ``featurize`` adds the ``features`` vector.
    If either class has no examples, every row gets the smoothed baseline log odds.
    """
    label_counts = materialize(label_counts)
    positives, negatives = label_counts.agg(
        *sum_columns("positives", "negatives")
    ).first()
    if not (positives and negatives):
        baseline_log_odds = math.log((positives + 1) / (negatives + 1))
        return lambda df: df.withColumn("log_odds", lit(baseline_log_odds))
    weights = create_map(lit(1.0), "positives", lit(0.0), "negatives")
    train_df = featurize(label_counts).select(
        "features", explode(weights).alias("label", "weight")
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=penalty, maxIter=50, tol=1e-5
    )
    model = estimator.fit(train_df.where(col("weight") > 0))

    def with_log_odds(df: DataFrame) -> DataFrame:
        margin = vector_to_array(col("rawPrediction"))[1]
        return model.transform(featurize(df)).select(
            *df.columns, margin.alias("log_odds")
        )

    return with_log_odds


def quality(
    predictions: DataFrame, label_col: str, score_col: str, model_name: str
) -> DataFrame:
    """Return one row of metrics for labelled predictions, including ``auc`` and ``log_loss``.

    For ROC AUC, scores are rounded to four decimal places and tied pairs count as half.
    """
    likelihood = when(col(label_col), col(score_col)).otherwise(1 - col(score_col))
    score_bins = (
        predictions.where(col(label_col).isNotNull())
        .groupBy(F.round(score_col, _AUC_DIGITS).alias("level"))
        .agg(
            F.max(lit(model_name)).alias("model"),
            *outcome_counts(label_col),
            F.sum(-log(likelihood)).alias("loss"),
        )
    )
    negatives_below = zeroifnull(
        F.sum("negatives").over(preceding_rows_window(["model"], ["level"]))
    )
    concordant_pairs = col("positives") * (negatives_below + col("negatives") / 2)
    row_count = total("positives") + total("negatives")
    total_pairs = total("positives").cast("double") * total("negatives")
    return (
        score_bins.withColumn("right_pairs", concordant_pairs)
        .groupBy("model")
        .agg(
            row_count.alias("scored_rows"),
            ratio(total("positives"), row_count).alias("positive_rate"),
            ratio(F.sum("right_pairs"), total_pairs).alias("auc"),
            ratio(F.sum("loss"), row_count).alias("log_loss"),
        )
    )


def publish_with_metrics(
    predictions: DataFrame,
    label_col: str,
    score_col: str,
    model_name: str,
    output_dir: str | None,
) -> DataFrame:
    """Publish and return predictions, and publish their metrics as ``<model_name>_quality``."""
    spark = predictions.sparkSession
    published_df = publish(
        predictions, resolve_output_path(spark, output_dir, model_name)
    )
    metrics = quality(published_df, label_col, score_col, model_name)
    metrics_path = resolve_output_path(spark, output_dir, f"{model_name}_quality")
    logger.info(
        "Model quality, also in %s: %s",
        metrics_path,
        publish(metrics, metrics_path).first(),
    )
    return published_df
