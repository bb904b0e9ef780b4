"""Unsupervised anomaly scoring of transactions against each sender's own history.

Each feature yields a surprise score (surprisal): roughly the negative log probability of a value at
least this unusual for the wallet. Wallets with little history have a weak baseline and so score low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    log,
    log1p,
    when,
)

from walletlake.functions.times import utc_hour
from walletlake.operators.joins import balanced_join, split_skewed_rows
from walletlake.operators.ordered import with_row_number
from walletlake.plans.vocabulary import counterparty, has_real_device
from walletlake.runtime import materialize, ensure_materialized

_SENDER = "sender_msisdn"
_HOURS_PER_BAND = 4
# Prior for a wallet's amounts, which dominates when it has little history: the number of
# pseudo-observations and their variance on the natural log scale.
_PRIOR_AMOUNTS = 3
_PRIOR_VARIANCE = 1.0


def _trait_columns() -> dict[str, Column]:
    return {
        "hour": floor(utc_hour("initiated_at") / _HOURS_PER_BAND).cast("string"),
        "handset": when(has_real_device(), col("device_imei_hash")),
        "counterparty": counterparty(),
    }


def _compute_rarities(df: DataFrame, features: list[str]) -> DataFrame:
    """Score each feature value by the fraction of the wallet's rows whose value is as rare or rarer.

    A new payee is therefore not anomalous for a wallet that always pays new payees. The window runs
    over a wallet's distinct frequencies, which are few even for a high-volume sender.
    """
    keys = [_SENDER, "trait"]
    value_counts = materialize(
        df.unpivot(_SENDER, features, "trait", "value")
        .dropna()
        .groupBy(*keys, "value")
        .count()
    )
    feature_window = Window.partitionBy(*keys)
    tail_probability = F.sum("rows").over(feature_window.orderBy("count")) / F.sum(
        "rows"
    ).over(feature_window)
    frequencies = value_counts.groupBy(*keys, "count").agg(F.sum("count").alias("rows"))
    frequencies = frequencies.select(
        *keys, "count", (-log(tail_probability)).alias("surprise")
    ).filter("surprise > 0")
    scored_df = balanced_join(
        value_counts, frequencies, [*keys, "count"], "inner"
    ).drop("count")
    return materialize(scored_df, partition_by=["trait"])


def _moment_aggregates() -> dict[str, Column]:
    log_amount = col("size")
    return {
        "amounts": count(log_amount),
        "sum": F.sum(log_amount),
        "squares": F.sum(log_amount * log_amount),
    }


def _amount_surprise() -> Column:
    """Score each amount against the wallet's other amounts in that currency, using a Student's t density."""
    log_amount = col("size")
    num_others = col("amounts") - 1
    mean = (col("sum") - log_amount) / num_others
    sum_sq_dev = (
        col("squares")
        - log_amount * log_amount
        - num_others * mean * mean
        + _PRIOR_AMOUNTS * _PRIOR_VARIANCE
    )
    distance = (log_amount - mean) ** 2 * num_others / (num_others + 1) / sum_sq_dev
    is_comparable = (num_others > 0) & col("currency").isNotNull()
    return when(
        is_comparable, (num_others + _PRIOR_AMOUNTS) / 2 * log1p(distance)
    ).alias("amount_surprise")


def _with_surprises_by_window(df: DataFrame, features: list[str]) -> DataFrame:
    """Add all surprise scores with a single shuffle, for wallets that fit in one task.

    Rarity is defined as in ``_compute_rarities``.
    """
    wallet_window = Window.partitionBy(_SENDER)
    currency_window = Window.partitionBy(_SENDER, "currency")
    moments = {
        name: moment.over(currency_window)
        for name, moment in _moment_aggregates().items()
    }
    scored_df = (
        df.repartition(_SENDER)
        .withColumns(moments)
        .select(*df.columns, _amount_surprise())
    )
    for feature in features:
        has_value = col(feature).isNotNull()
        tail_probability = count(feature).over(wallet_window.orderBy("_alike")) / count(
            feature
        ).over(wallet_window)
        scored_df = (
            scored_df.withColumn(
                "_alike", count(feature).over(Window.partitionBy(_SENDER, feature))
            )
            .withColumn(
                f"{feature}_surprise", when(has_value, F.abs(log(tail_probability)))
            )
            .drop("_alike")
        )
    return scored_df


def _with_surprises_by_join(df: DataFrame, features: list[str]) -> DataFrame:
    """Add all surprise scores to the materialized rows of skewed senders, spreading each across tasks."""
    moments = df.groupBy(_SENDER, "currency").agg(
        *[moment.alias(name) for name, moment in _moment_aggregates().items()]
    )
    scored_df = balanced_join(df, moments, [_SENDER, "currency"]).select(
        *df.columns, _amount_surprise()
    )
    rarities = _compute_rarities(df, features)
    for feature in features:
        feature_scores = rarities.filter(col("trait") == feature).select(
            _SENDER, "value", "surprise"
        )
        feature_scores = feature_scores.toDF(_SENDER, feature, f"{feature}_surprise")
        # Materialize each feature separately so low-cardinality ones are recognized as broadcastable.
        scored_df = balanced_join(
            scored_df, materialize(feature_scores), [_SENDER, feature], weigh=df
        )
    return scored_df


def compute_behaviour_scores(transactions: DataFrame) -> DataFrame:
    """Return four surprise scores, their sum and its rank for each transaction with a sender.

    Rank 1 is the most anomalous.
    """
    features = _trait_columns()
    base_columns = ["transaction_id", _SENDER, "initiated_at", "amount", "currency"]
    features_df = ensure_materialized(
        transactions.filter(col(_SENDER).isNotNull())
        .withColumns(features)
        .select(*base_columns, *features, log1p("amount").alias("size"))
    )
    non_skewed_df, skewed_df = split_skewed_rows(features_df, [_SENDER])
    scored_df = _with_surprises_by_window(non_skewed_df, list(features))
    if skewed_df is not None:
        scored_df = scored_df.unionByName(
            _with_surprises_by_join(materialize(skewed_df), list(features))
        )

    # Round so that the ranking does not depend on floating-point summation order.
    score_columns = [f"{feature}_surprise" for feature in ("amount", *features)]
    rounded_scores = [
        F.round(coalesce(name, lit(0.0)), 6).alias(name) for name in score_columns
    ]
    scored_df = scored_df.select(*base_columns, *rounded_scores).withColumn(
        "anomaly_score", sum(map(col, score_columns))
    )
    return with_row_number(
        scored_df, [desc("anomaly_score"), "transaction_id"], "anomaly_rank"
    )
