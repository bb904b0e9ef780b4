"""Merchant settlement, inter-operator settlement and aging of pending transactions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from walletlake.functions.measures import from_cents, to_cents, total
from walletlake.functions.parsing import as_number
from walletlake.functions.times import utc_date
from walletlake.operators.frames import explode_records
from walletlake.plans.reporting.numbering import with_operator_by_prefix
from walletlake.plans.silver.validation import filter_known_operators
from walletlake.plans.vocabulary import has_status, has_type, succeeded
from walletlake.runtime import ensure_materialized

# Inclusive lower bounds, in days, of the age bands for pending transactions.
AGE_BANDS = (0, 2, 7, 30)


def compute_daily_merchant_totals(transactions: DataFrame) -> DataFrame:
    """Sum each merchant's successful payments by completion date, falling back to initiation date.

    Payments with a null merchant ID are kept as separate groups, since those amounts are still owed.
    """
    return (
        transactions.filter(succeeded() & has_type("PAYMENT"))
        .groupBy(
            "partner_merchant_id",
            "currency",
            utc_date(coalesce("completed_at", "initiated_at")).alias("settlement_date"),
        )
        .agg(
            count("*").alias("payments"),
            count_if(isnull("amount")).alias("unknown_amounts"),
            from_cents(total(to_cents(col("amount")))).alias("amount"),
            from_cents(total(to_cents(as_number(col("fees"))))).alias("fees"),
        )
    )


def compute_operator_net_positions(
    transactions: DataFrame, operators: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Net successful transfers by day, currency and operator pair, with one row for each side.

    The feed only identifies the sender's operator. The receiver's is resolved by longest match in
    ``prefixes``, falling back to the known operator it most recently sent through, and is null otherwise.
    Each day's positions sum to 0.
    """
    party_cols = ["sender_msisdn", "receiver_msisdn", "operator_code"]
    cents = when(succeeded() & has_type("TRANSFER"), to_cents(col("amount"))).alias(
        "cents"
    )
    df = ensure_materialized(
        transactions.select(*party_cols, "currency", "initiated_at", cents)
    )
    last_used_operators = (
        filter_known_operators(df, operators)
        .groupBy(col("sender_msisdn").alias("receiver_msisdn"))
        .agg(
            F.max(struct("initiated_at", "operator_code"))["operator_code"].alias(
                "home"
            )
        )
    )
    keys = ["transaction_date", "currency"]
    payer = col("payer")
    payee = col("payee")
    amount_cents = col("moved")
    legs = explode_records(
        [
            {
                "operator_code": payer,
                "other_operator_code": payee,
                "paid": amount_cents,
                "received": 0.0,
            },
            {
                "operator_code": payee,
                "other_operator_code": payer,
                "paid": 0.0,
                "received": amount_cents,
            },
        ]
    )
    transfer_totals = (
        df.filter(isnotnull("cents"))
        .withColumns(
            {
                "transaction_date": utc_date("initiated_at"),
                "payer": col("operator_code"),
            }
        )
        .groupBy("receiver_msisdn", payer, *keys)
        .agg(F.sum("cents").alias("moved"))
        .join(last_used_operators, "receiver_msisdn", "left")
    )
    return (
        with_operator_by_prefix(transfer_totals, "receiver_msisdn", prefixes, "planned")
        .withColumn("payee", coalesce("planned", "home"))
        .filter(~payer.eqNullSafe(payee))
        .select(*keys, legs)
        .groupBy(*keys, "operator_code", "other_operator_code")
        .agg(
            from_cents(F.sum("paid")).alias("paid"),
            from_cents(F.sum("received")).alias("received"),
            from_cents(F.sum("received") - F.sum("paid")).alias("net_position"),
        )
    )


def summarize_pending_by_age(transactions: DataFrame, as_of: date) -> DataFrame:
    """Aggregate pending transactions by operator, currency and age band.

    The band is null if the initiation date is missing or later than ``as_of``.
    """
    age_days = datediff(lit(as_of), utc_date("initiated_at"))
    age_band = coalesce(
        *[when(age_days >= min_days, min_days) for min_days in reversed(AGE_BANDS)]
    )
    return (
        transactions.filter(has_status("PENDING"))
        .groupBy("operator_code", "currency", age_band.alias("least_age_days"))
        .agg(
            count("*").alias("transactions"),
            total("amount").alias("total_amount"),
            F.min("initiated_at").alias("oldest_at"),
        )
    )
