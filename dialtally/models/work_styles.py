"""Cluster accounts into work styles by their distribution of time across dialer states."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, lit

from dialtally.domain import dialer
from dialtally.operators.aggregates import row_total, sum_per_key
from dialtally.sources.scratch import materialize
from dialtally.sources.tables import read_table

STYLE_STATES = ("on_call", "ready", "after_call_work", "not_ready")
SHARE_COLUMNS = tuple(f"{state}_share" for state in STYLE_STATES)


def compute_time_shares(agent_states: DataFrame) -> DataFrame:
    """Compute each state's share of the four-state total, per account with any calling time."""
    seconds_cols = [dialer.seconds_column(state) for state in STYLE_STATES]
    calling_seconds = row_total(
        [dialer.seconds_column(state) for state in dialer.CALLING_STATES]
    )
    account_totals = sum_per_key(
        dialer.with_seconds(agent_states, STYLE_STATES), ["email"], seconds_cols
    )
    shares = [
        (col(name) / row_total(seconds_cols)).alias(alias)
        for name, alias in zip(seconds_cols, SHARE_COLUMNS)
    ]
    return account_totals.where(calling_seconds > 0).select("email", *shares)


def with_work_style(
    shares: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add ``work_style``, a k-means cluster ID ordered by ascending share of time on call.

    A single run can converge to a poor local optimum, so the lowest-cost of ``num_runs`` is used.
    """
    shares = materialize(shares)
    # MLlib's k-means fails on fewer than two distinct points.
    if len(shares.select(*SHARE_COLUMNS).distinct().take(2)) < 2:
        return shares.withColumn("work_style", lit(0))
    features_df = shares.withColumn("features", array_to_vector(array(*SHARE_COLUMNS)))
    models = (
        KMeans(k=num_clusters, seed=seed, maxIter=50).fit(features_df)
        for seed in range(num_runs)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centers = [tuple(center) for center in best_model.clusterCenters()]
    cluster_ranks = lit([sorted(centers).index(center) for center in centers])
    work_style = get(cluster_ranks, col("prediction")).alias("work_style")
    return best_model.transform(features_df).select(*shares.columns, work_style)


def agent_work_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the accounts into four work styles."""
    return with_work_style(
        compute_time_shares(read_table(spark, data_dir, "agent_states"))
    )
