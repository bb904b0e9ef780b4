"""Cluster wallets by their mix of transaction types."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit

from walletlake.plans.vocabulary import TRANSACTION_TYPES, has_type, succeeded
from walletlake.runtime import map_concurrently, materialize

SHARE_COLUMNS = {
    txn_type: f"{txn_type.lower()}_share" for txn_type in TRANSACTION_TYPES
}

_NUM_INITIALIZATIONS = 3
_MAX_ATTEMPTS = 5


def compute_usage_mix(transactions: DataFrame) -> DataFrame:
    """Return each sender's successful transaction count and the share of each transaction type."""
    return (
        transactions.filter(
            succeeded() & has_type(*SHARE_COLUMNS) & col("sender_msisdn").isNotNull()
        )
        .groupBy(col("sender_msisdn").alias("msisdn"))
        .agg(
            count("*").alias("transactions"),
            *[
                (count_if(has_type(txn_type)) / count("*")).alias(name)
                for txn_type, name in SHARE_COLUMNS.items()
            ],
        )
    )


def _fit_best_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means with several seeds and return the lowest-cost model with no empty clusters.

    If every model has an empty cluster, retry with new seeds and more initialization steps.
    """

    def count_empty_clusters(model: KMeansModel) -> int:
        return num_clusters - sum(size > 0 for size in model.summary.clusterSizes)

    for attempt in range(1, _MAX_ATTEMPTS + 1):
        estimators = [
            KMeans(
                k=num_clusters,
                weightCol="count",
                maxIter=100,
                initSteps=2 * attempt,
                seed=seed,
            )
            for seed in range(
                attempt * _NUM_INITIALIZATIONS, (attempt + 1) * _NUM_INITIALIZATIONS
            )
        ]
        models = map_concurrently(
            points.sparkSession, lambda estimator: estimator.fit(points), estimators
        )
        best_model = min(
            models,
            key=lambda model: (count_empty_clusters(model), model.summary.trainingCost),
        )
        if not count_empty_clusters(best_model):
            return best_model
    raise RuntimeError(
        f"No start of k-means used all {num_clusters} clusters; ask for fewer segments."
    )


def segment_wallets(transactions: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each sender's usage mix and ``segment``. Identical mixes are clustered as one weighted point."""
    features = array_to_vector(array(*SHARE_COLUMNS.values())).alias("features")
    wallets = materialize(compute_usage_mix(transactions))
    points = materialize(wallets.groupBy(*SHARE_COLUMNS.values()).count()).select(
        features, "count"
    )
    num_clusters = min(num_segments, points.count())
    if num_clusters < 2:
        return wallets.withColumn("segment", lit(0))
    predictions = _fit_best_kmeans(points, num_clusters).transform(
        wallets.select("*", features)
    )
    return predictions.select(*wallets.columns, col("prediction").alias("segment"))
