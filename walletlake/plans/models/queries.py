"""Train and apply the models on a folder of raw tables or on a lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from walletlake.datasets import OPERATORS
from walletlake.plans.layers import Layers, open_layers
from walletlake.plans.models import behaviour, forecast, risk, segments
from walletlake.plans.periods import Period


def _score_and_evaluate(
    layers: Layers, labelled_df: DataFrame, score_name: str
) -> DataFrame:
    """Score the holdout transactions and report evaluation metrics as ``<score_name>_quality``."""
    scored_df = risk.score_later_transactions(
        labelled_df, Period.of(layers.spark).scoring_start
    )
    layers.report(f"{score_name}_quality", risk.quality(scored_df))
    return scored_df.select("transaction_id", col("score").alias(score_name))


def fraud_score_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on analyst reviews of earlier transactions and score later ones for fraud."""
    layers = open_layers(spark, folder)
    transactions = layers.transactions(through="device_imei_hash")
    reviews = layers.deliveries.fraud_reviews()
    return _score_and_evaluate(
        layers, risk.with_fraud_label(transactions, reviews), "fraud_score"
    )


def failure_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on earlier outcomes to predict, at initiation, which later transactions will fail."""
    layers = open_layers(spark, folder)
    transactions = layers.transactions(through="device_imei_hash")
    return _score_and_evaluate(
        layers, risk.with_failure_label(transactions), "failure_score"
    )


def wallet_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster wallets into four usage segments by their mix of transaction types."""
    return segments.segment_wallets(open_layers(spark, folder).transactions())


def operator_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each operator's daily transaction volume for two weeks, alongside the actual counts."""
    layers = open_layers(spark, folder)
    period = Period.of(spark)
    return forecast.forecast_volume(
        layers.transactions(),
        layers.silver(OPERATORS),
        period.start,
        period.forecast_start,
        period.end,
    )


def behaviour_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank transactions by how unusual their amount, hour, handset and payee are for the sender."""
    return behaviour.compute_behaviour_scores(
        open_layers(spark, folder).transactions(through="partner_merchant_id")
    )
