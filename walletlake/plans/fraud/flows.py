"""Detect duplicate payments and pass-through wallets."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from walletlake.functions.measures import from_cents, to_cents, total
from walletlake.functions.times import utc_date
from walletlake.operators.frames import explode_records
from walletlake.operators.windows import sliding_totals
from walletlake.plans.vocabulary import counterparty, has_type, succeeded

# An identical payment submitted within this window is treated as a retry.
RETRY_WINDOW = timedelta(minutes=2)
# A wallet is considered pass-through if its outflow is within this percentage of its inflow.
PASS_THROUGH_PERCENT = 10


def _filter_successful(transactions: DataFrame) -> DataFrame:
    successful = transactions.filter(succeeded() & (col("amount") > 0))
    return successful.dropna(subset=["sender_msisdn", "initiated_at"])


def find_double_submissions(
    transactions: DataFrame, window: timedelta = RETRY_WINDOW
) -> DataFrame:
    """Count successful payments that repeat an earlier one within ``window``, per payment key and day.

    A retry has its own ID, so deduplication does not remove it. If identical payments share a timestamp
    and have no earlier match, one of them counts as the original.
    """
    payment_keys = [
        "sender_msisdn",
        "transaction_type",
        "counterparty",
        "currency",
        "amount",
    ]
    row_count = col("rows")
    repeats = col("repeats")
    payments = (
        _filter_successful(transactions)
        .withColumn("counterparty", counterparty())
        .dropna(subset="counterparty")
    )
    return (
        sliding_totals(
            payments, payment_keys, "initiated_at", {"rows": count("*")}, before=window
        )
        .withColumn(
            "repeats",
            when(col("rows_in_window") > row_count, row_count).otherwise(row_count - 1),
        )
        .filter(repeats > 0)
        .groupBy(*payment_keys, utc_date("initiated_at").alias("transaction_date"))
        .agg(
            F.sum(repeats).alias("repeats"),
            F.min("initiated_at").alias("first_repeat_at"),
        )
    )


def find_pass_through_days(
    transactions: DataFrame, tolerance_percent: int = PASS_THROUGH_PERCENT
) -> DataFrame:
    """Find the days when a wallet's outgoing transfers and withdrawals roughly equal its incoming transfers.

    At least one outflow must follow the first inflow. This pattern is typical of money mule accounts.
    """
    sender = col("sender_msisdn")
    receiver = col("receiver_msisdn")
    is_transfer = has_type("TRANSFER") & (sender != receiver)
    ledger_entries = explode_records(
        [
            {"msisdn": receiver, "is_receipt": True, "counts": is_transfer},
            {
                "msisdn": sender,
                "is_receipt": False,
                "counts": is_transfer | has_type("WITHDRAWAL"),
            },
        ]
    )
    is_receipt = col("is_receipt")
    time = col("initiated_at")
    cents = to_cents(col("amount"))
    inflow = col("received")
    outflow = col("moved_on")
    return (
        _filter_successful(transactions)
        .select("currency", "amount", time, ledger_entries)
        .filter("counts")
        .groupBy("msisdn", "currency", utc_date(time).alias("transaction_date"))
        .agg(
            count_if(is_receipt).alias("receipts"),
            total(cents, is_receipt).alias("received"),
            total(cents, ~is_receipt).alias("moved_on"),
            F.min(when(is_receipt, time)).alias("first_received_at"),
            F.max(when(~is_receipt, time)).alias("last_moved_at"),
        )
        .filter(col("first_received_at") < col("last_moved_at"))
        .filter(100 * F.abs(outflow - inflow) <= tolerance_percent * inflow)
        .withColumns({"received": from_cents(inflow), "moved_on": from_cents(outflow)})
    )
