"""Detect mirror transfers: equal-amount transfers in opposite directions within a short window.

Pairs are only enumerated when the output requires them. Counting pairs and flagging their transfers
use sliding-window totals, which take linear time even for a very active pair of wallets.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    shiftright,
    when,
)

from walletlake.functions.measures import total
from walletlake.functions.times import seconds_between
from walletlake.operators.joins import balanced_join, band_join
from walletlake.operators.windows import sliding_totals
from walletlake.plans.vocabulary import has_type

MIRROR_WINDOW = timedelta(seconds=60)
LEG_COLUMNS = (
    "transaction_id",
    "sender_msisdn",
    "receiver_msisdn",
    "amount",
    "initiated_at",
)

_ROUTE_KEYS = ["low", "high", "amount"]


def select_transfer_legs(transactions: DataFrame) -> DataFrame:
    """Select each transfer's ID, sender, receiver, amount and timestamp, dropping rows with nulls."""
    return transactions.filter(has_type("TRANSFER")).select(*LEG_COLUMNS).dropna()


def _is_low_to_high() -> Column:
    return col("sender_msisdn") <= col("receiver_msisdn")


def _is_high_to_low() -> Column:
    return col("sender_msisdn") >= col("receiver_msisdn")


def join_mirror_legs(
    legs: DataFrame, candidates: DataFrame, window: timedelta = MIRROR_WINDOW
) -> DataFrame:
    """Join each leg to the ``candidates`` that mirror it and have a different transaction ID.

    Non-key candidate columns are prefixed with ``answer_``. Adds the sorted ID pair and ``delta_seconds``.
    """
    key_mapping = {
        "sender_msisdn": "receiver_msisdn",
        "receiver_msisdn": "sender_msisdn",
        "amount": "amount",
    }
    reversed_legs = candidates.toDF(
        *[key_mapping.get(name, f"answer_{name}") for name in candidates.columns]
    )
    id_columns = ("transaction_id", "answer_transaction_id")
    return (
        band_join(
            legs,
            reversed_legs,
            list(key_mapping),
            "initiated_at",
            "answer_initiated_at",
            window,
        )
        .filter(col(id_columns[0]) != col(id_columns[1]))
        .withColumns(
            {
                "transaction_id_a": least(*id_columns),
                "transaction_id_b": greatest(*id_columns),
                "delta_seconds": F.abs(
                    seconds_between("initiated_at", "answer_initiated_at")
                ),
            }
        )
    )


def mirror_pairs(
    transactions: DataFrame, window: timedelta = MIRROR_WINDOW
) -> DataFrame:
    """Return each mirrored ID pair with the lower ID's sender and receiver and the number of row pairs.

    Duplicate rows are aggregated into counts before the join, and the counts are multiplied afterwards.
    """
    legs = select_transfer_legs(transactions)
    legs = legs.groupBy(legs.columns).count()
    has_lower_id = col("transaction_id") == col("transaction_id_a")
    sender = col("sender_msisdn")
    receiver = col("receiver_msisdn")
    return (
        join_mirror_legs(
            legs.filter(_is_low_to_high()), legs.filter(_is_high_to_low()), window
        )
        .filter(has_lower_id | (sender != receiver))
        .groupBy(
            "transaction_id_a",
            "transaction_id_b",
            when(has_lower_id, sender).otherwise(receiver).alias("sender_msisdn"),
            when(has_lower_id, receiver).otherwise(sender).alias("receiver_msisdn"),
            "amount",
        )
        .agg(
            F.min("delta_seconds").alias("delta_seconds"),
            F.sum(col("count") * col("answer_count")).alias("row_pairs"),
        )
    )


def _with_route_keys(transfers: DataFrame) -> DataFrame:
    party_columns = ("sender_msisdn", "receiver_msisdn")
    return transfers.withColumns(
        {"low": least(*party_columns), "high": greatest(*party_columns)}
    )


def _count_by_direction(
    keyed_transfers: DataFrame, keys: Sequence[str], window: timedelta
) -> DataFrame:
    """Count transfers per direction at each timestamp and within ``window`` of it. Self-transfers count in both."""
    aggregations = {
        "up": count_if(_is_low_to_high()),
        "down": count_if(_is_high_to_low()),
    }
    return sliding_totals(
        keyed_transfers, keys, "initiated_at", aggregations, window, window
    )


def count_mirror_pairs(
    transactions: DataFrame, window: timedelta = MIRROR_WINDOW
) -> DataFrame:
    """Return a single row whose ``pairs`` column counts the mirrored row pairs with different IDs.

    Computed as all pairs minus same-ID pairs. To get both counts in one scan, each leg is exploded into
    two rows: one with its ID as ``scope`` and one with a null ``scope``.
    """
    scopes = explode(array(lit(None), "transaction_id"))
    legs = _with_route_keys(select_transfer_legs(transactions)).withColumn(
        "scope", scopes
    )
    doubled_count = (
        col("up")
        * col("down_in_window")
        * when(col("low") == col("high"), 1).otherwise(2)
    )
    signed = when(isnull("scope"), doubled_count).otherwise(-doubled_count)
    return _count_by_direction(legs, [*_ROUTE_KEYS, "scope"], window).agg(
        shiftright(total(signed), 1).alias("pairs")
    )


def filter_mirrored_transfers(
    transactions: DataFrame, window: timedelta = MIRROR_WINDOW
) -> DataFrame:
    """Keep the transfers that have a mirror. ``transactions`` must be unique by ID and is scanned twice."""
    keyed_transfers = _with_route_keys(
        transactions.filter(has_type("TRANSFER")).dropna(subset=LEG_COLUMNS)
    )
    mirror_timestamps = _find_mirror_timestamps(keyed_transfers, window).select(
        *_ROUTE_KEYS, "initiated_at"
    )
    flagged = balanced_join(
        keyed_transfers, mirror_timestamps, [*_ROUTE_KEYS, "initiated_at"], "left_semi"
    )
    return flagged.select(transactions.columns)


def build_mirror_edges(
    transactions: DataFrame, window: timedelta = MIRROR_WINDOW
) -> DataFrame:
    """Return one (``source``, ``target``) edge per wallet pair with a mirror transfer, excluding self-loops."""
    keyed_transfers = _with_route_keys(select_transfer_legs(transactions)).filter(
        col("low") != col("high")
    )
    return (
        _find_mirror_timestamps(keyed_transfers, window)
        .select("low", "high")
        .distinct()
        .toDF("source", "target")
    )


def _find_mirror_timestamps(keyed_transfers: DataFrame, window: timedelta) -> DataFrame:
    min_count = when(col("low") == col("high"), 2).otherwise(1)
    return _count_by_direction(keyed_transfers, _ROUTE_KEYS, window).filter(
        least("up_in_window", "down_in_window") >= min_count
    )
