"""Train a binary classifier on earlier transactions and score later ones.

All features are available when a transaction is initiated, which prevents target leakage.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    floor,
    lit,
    log2,
    try_divide,
    when,
)

from walletlake.functions.measures import total
from walletlake.functions.times import utc_midnight, utc_hour
from walletlake.operators.ordered import with_running_totals
from walletlake.plans.fraud.tracing import latest_verdicts
from walletlake.plans.vocabulary import has_real_device, has_status, succeeded
from walletlake.runtime import materialize, ensure_materialized

_NUM_HASHED_FEATURES = 1 << 13


def with_fraud_label(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``label`` from the latest analyst verdict. Without a verdict it is null, not false."""
    verdicts = latest_verdicts(reviews).withColumnRenamed("is_fraud", "label")
    return transactions.join(verdicts, "transaction_id", "left")


def with_failure_label(transactions: DataFrame) -> DataFrame:
    """Add ``label``: true for a failure, false for a success, and otherwise null."""
    return transactions.withColumn(
        "label", when(has_status("FAILED", "SUCCESS"), ~succeeded())
    )


def _feature_columns() -> dict[str, Column]:
    amount_bucket = floor(log2(col("amount") + 1))
    feature_inputs = {
        "kind": ["transaction_type"],
        "route": ["channel"],
        "operator": ["operator_code"],
        "hour": [utc_hour("initiated_at")],
        "handset": [has_real_device()],
        "size": ["currency", amount_bucket],
        "size_of_kind": ["currency", floor(amount_bucket / 2), "transaction_type"],
        "route_of_operator": ["channel", "operator_code"],
    }
    return {name: concat_ws("/", *columns) for name, columns in feature_inputs.items()}


def score_later_transactions(labelled_df: DataFrame, scoring_start: date) -> DataFrame:
    """Train on labelled rows before ``scoring_start``; return later IDs with ``score`` and ``label``.

    The model is a logistic regression on hashed categorical features, so null and unseen values need
    no special handling. Identical training rows are aggregated into one weighted row to keep each
    iteration cheap. If either class is missing from training, every row gets the smoothed base rate.
    """
    features = _feature_columns()
    is_holdout = col("initiated_at") >= utc_midnight(scoring_start)
    features_df = ensure_materialized(
        labelled_df.filter(is_holdout | col("label").isNotNull())
        .withColumns(features)
        .select(
            "transaction_id",
            is_holdout.alias("is_later"),
            col("label").cast("double"),
            *features,
        )
    )
    training_df = materialize(
        features_df.filter(~col("is_later")).groupBy("label", *features).count()
    )
    class_counts = dict(training_df.groupBy("label").sum("count").collect())
    holdout_df = features_df.filter("is_later")
    if len(class_counts) < 2:
        score = lit((class_counts.get(1.0, 0) + 1) / (sum(class_counts.values()) + 2))
    else:
        hasher = FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=1 / sum(class_counts.values()),
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        holdout_df = (
            Pipeline(stages=[hasher, regression]).fit(training_df).transform(holdout_df)
        )
        score = vector_to_array("probability")[1]
    return holdout_df.select(
        "transaction_id", score.alias("score"), col("label").cast("boolean")
    )


def quality(scored_df: DataFrame) -> DataFrame:
    """Return one row with the positive and negative label counts and the ROC AUC.

    Tied scores count as half. The AUC is null unless both classes are present.
    """
    label = col("label")
    positives = col("positives")
    negatives = col("negatives")
    counts_by_score = (
        scored_df.filter(label.isNotNull())
        .groupBy(lit("all").alias("curve"), "score")
        .agg(count_if(label).alias("positives"), count_if(~label).alias("negatives"))
    )
    return (
        with_running_totals(counts_by_score, ["curve"], ["score"], ["negatives"])
        .withColumn("wins", positives * (col("running_negatives") - negatives / 2))
        .agg(
            total(positives).alias("positives"),
            total(negatives).alias("negatives"),
            try_divide(
                try_divide(F.sum("wins"), F.sum(positives)), F.sum(negatives)
            ).alias("auc"),
        )
    )
