"""Velocity checks for senders with abnormally high transaction rates. Window bounds are inclusive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lag,
    sequence,
    when,
)

from walletlake.functions.times import add_duration, time_bucket, time_buckets, utc_date
from walletlake.operators.joins import balanced_join
from walletlake.operators.windows import sliding_totals
from walletlake.runtime import materialize, ensure_materialized

# A burst is at least BURST_SIZE transactions from one sender within BURST_WINDOW.
BURST_SIZE = 25
BURST_WINDOW = timedelta(minutes=10)

_SENDER, _TIME = "sender_msisdn", "initiated_at"


def _compute_window_counts(
    transactions: DataFrame, **window_bounds: timedelta
) -> DataFrame:
    with_sender = transactions.filter(col(_SENDER).isNotNull())
    return sliding_totals(
        with_sender, [_SENDER], _TIME, {"rows": count(_TIME)}, **window_bounds
    )


def filter_burst_candidates(
    transactions: DataFrame,
    threshold: int = BURST_SIZE,
    window: timedelta = BURST_WINDOW,
) -> DataFrame:
    """Prefilter to a small superset of the rows in bursts. The input is scanned twice.

    A burst spans at most two adjacent window-sized time buckets, so one holds at least half of its rows.
    Finding those buckets takes one count and no sort, and keeps normal traffic out of the sliding windows.
    """
    bucket = col("slot")
    bucketed = transactions.dropna(subset=[_SENDER, _TIME]).withColumn(
        "slot", time_bucket(_TIME, window)
    )
    dense_buckets = (
        bucketed.groupBy(_SENDER, bucket).count().filter(2 * col("count") >= threshold)
    )
    candidate_buckets = dense_buckets.select(
        _SENDER, explode(sequence(bucket - 1, bucket + 1)).alias("slot")
    )
    return balanced_join(
        bucketed, candidate_buckets, [_SENDER, "slot"], "left_semi"
    ).drop("slot")


def compute_peak_velocity(
    transactions: DataFrame,
    threshold: int = BURST_SIZE,
    window: timedelta = BURST_WINDOW,
) -> DataFrame:
    """Return each sender's maximum row count in any window, or 0 if fewer than two rows have a timestamp."""
    timestamp_count = F.sum("rows")
    return (
        _compute_window_counts(transactions, after=window)
        .groupBy(_SENDER)
        .agg(
            timestamp_count.alias("timed_rows"),
            when(timestamp_count >= 2, F.max("rows_in_window"))
            .otherwise(0)
            .alias("max_in_window"),
        )
        .withColumn("is_suspicious", col("max_in_window") >= threshold)
    )


def summarize_daily_alerts(
    events: DataFrame, threshold: int = BURST_SIZE, window: timedelta = BURST_WINDOW
) -> DataFrame:
    """Aggregate the events whose trailing window reaches the burst threshold, by sender and day."""
    return (
        _compute_window_counts(events, before=window)
        .filter(col("rows_in_window") >= threshold)
        .groupBy(_SENDER, utc_date(_TIME).alias("alert_date"))
        .agg(
            F.min(_TIME).alias("first_alert_at"),
            F.sum("rows").alias("alerting_events"),
            F.max("rows_in_window").alias("peak_in_window"),
        )
    )


def _compute_burst_intervals(
    transactions: DataFrame, threshold: int, window: timedelta
) -> DataFrame:
    """Return non-overlapping intervals covering all bursts, each labeled with its ``episode``.

    Bursts that start in the same window-sized time bucket always merge, so a sender's window partition
    has at most one row per bucket, regardless of transaction volume.
    """
    sender_window = Window.partitionBy(_SENDER).orderBy("span_start")
    previous_end = col("earlier_end")
    return (
        _compute_window_counts(transactions, after=window)
        .filter(col("rows_in_window") >= threshold)
        .groupBy(_SENDER, time_bucket(_TIME, window).alias("slot"))
        .agg(
            F.min(_TIME).alias("span_start"),
            add_duration(F.max(_TIME), window).alias("span_end"),
            F.max("rows_in_window").alias("peak_in_window"),
        )
        .withColumn("earlier_end", lag("span_end").over(sender_window))
        .withColumn(
            "episode", count_if(col("span_start") > previous_end).over(sender_window)
        )
        .withColumn(
            "span_start",
            greatest(
                "span_start", add_duration(previous_end, timedelta(microseconds=1))
            ),
        )
        .drop("slot", "earlier_end")
    )


def filter_burst_transactions(
    transactions: DataFrame,
    threshold: int = BURST_SIZE,
    window: timedelta = BURST_WINDOW,
) -> DataFrame:
    """Keep the transactions in a burst, labeled with the sender's ``episode``. The input is scanned twice."""
    candidates = materialize(filter_burst_candidates(transactions, threshold, window))
    buckets = explode(time_buckets("span_start", "span_end", window))
    return balanced_join(
        candidates.withColumn("slot", time_bucket(_TIME, window)),
        _compute_burst_intervals(candidates, threshold, window).withColumn(
            "slot", buckets
        ),
        [_SENDER, "slot"],
        "inner",
        where=col(_TIME).between(col("span_start"), col("span_end")),
    ).drop("slot", "span_start", "span_end")


def summarize_episodes(
    transactions: DataFrame,
    threshold: int = BURST_SIZE,
    window: timedelta = BURST_WINDOW,
) -> DataFrame:
    """Merge overlapping bursts into episodes and return one summary row per episode."""
    df = ensure_materialized(transactions.select(_SENDER, _TIME, "receiver_msisdn"))
    return (
        filter_burst_transactions(df, threshold, window)
        .groupBy(_SENDER, "episode")
        .agg(
            F.min(_TIME).alias("started_at"),
            F.max(_TIME).alias("ended_at"),
            count("*").alias("transactions"),
            F.max("peak_in_window").alias("peak_in_window"),
            count_distinct("receiver_msisdn").alias("receivers"),
        )
        .drop("episode")
    )
