"""Audit the star schema for data quality issues that its data tests do not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    row_number,
    sort_array,
    when,
)

from walletlake.functions.measures import total
from walletlake.functions.times import utc_date
from walletlake.operators.history import count_holders_by_period
from walletlake.operators.joins import balanced_join, is_valid_at
from walletlake.plans.gold.star import FACT_KEYS
from walletlake.plans.vocabulary import succeeded
from walletlake.runtime import ensure_materialized


def find_grain_conflicts(fact: DataFrame) -> DataFrame:
    """Find combinations of the four dimension keys that appear in more than one fact row."""
    return (
        fact.groupBy(*FACT_KEYS)
        .agg(
            count("*").alias("transactions"),
            F.min("transaction_id").alias("first_transaction_id"),
            F.max("transaction_id").alias("last_transaction_id"),
        )
        .filter(col("transactions") > 1)
    )


def compute_key_coverage(
    transactions: DataFrame, versions: DataFrame, operators: DataFrame
) -> DataFrame:
    """Count daily transactions by number of matching customers, with unmatched ones split by reason.

    To avoid fan-out, each transaction joins to one validity period of its sender's MSISDN rather than to
    every holder. If no period covers it, it joins to the first one, which marks the MSISDN as known.
    """
    sender_window = Window.partitionBy("sender_msisdn").orderBy("valid_from")
    periods = (
        count_holders_by_period(versions, "msisdn")
        .withColumnRenamed("msisdn", "sender_msisdn")
        .withColumn("is_first", row_number().over(sender_window) == 1)
    )
    time = col("initiated_at")
    sender = col("sender_msisdn")
    is_fallback_match = col("is_first") & (time.isNull() | (time < col("valid_from")))
    df = transactions.select(sender, time, "operator_code")
    df = balanced_join(
        df, periods, ["sender_msisdn"], where=is_valid_at(time) | is_fallback_match
    )
    known_operators = operators.select("operator_code", lit(True).alias("has_operator"))
    holder_count = when(is_fallback_match, 0).otherwise(col("holders"))
    return (
        balanced_join(df, known_operators, ["operator_code"])
        .groupBy(utc_date(time).alias("transaction_date"))
        .agg(
            count("*").alias("transactions"),
            count_if(holder_count == 1).alias("one_customer"),
            count_if(holder_count > 1).alias("several_customers"),
            count_if(sender.isNull()).alias("no_sender"),
            count_if(sender.isNotNull() & holder_count.isNull()).alias(
                "unknown_sender"
            ),
            count_if(holder_count == 0).alias("outside_validity"),
            count_if(col("has_operator").isNull()).alias("no_operator"),
        )
    )


def find_shared_msisdn_periods(versions: DataFrame) -> DataFrame:
    """Find the contiguous periods in which two or more customers held the same MSISDN.

    Uses a running count of holders per MSISDN to avoid comparing versions pairwise.
    """
    versions = ensure_materialized(
        versions.select("customer_id", "msisdn", "valid_from", "valid_to")
    )
    is_shared = col("holders") > 1
    period_id = count_if(~is_shared).over(
        Window.partitionBy("msisdn").orderBy("valid_from")
    )
    periods = (
        count_holders_by_period(versions, "msisdn")
        .withColumn("period", period_id)
        .filter(is_shared)
        .groupBy("msisdn", "period")
        .agg(
            F.min("valid_from").alias("shared_from"),
            max_by("valid_to", "valid_from").alias("shared_to"),
            F.max("holders").alias("peak_customers"),
        )
    )
    overlaps = coalesce(
        greatest("valid_from", "shared_from") < least("valid_to", "shared_to"),
        lit(True),
    )
    return (
        balanced_join(versions, periods, ["msisdn"], "inner", where=overlaps)
        .groupBy("msisdn", "shared_from", "shared_to")
        .agg(
            sort_array(collect_set("customer_id")).alias("customer_ids"),
            F.max("peak_customers").alias("peak_customers"),
        )
    )


def compute_calendar_coverage(
    calendar: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Count transactions for every date in the date dimension and for any dates missing from it."""
    daily_counts = transactions.groupBy(
        utc_date("initiated_at").alias("full_date")
    ).count()
    return calendar.join(daily_counts, "full_date", "full").select(
        *calendar.columns,
        col("year").isNotNull().alias("in_calendar"),
        coalesce("count", lit(0)).alias("transactions"),
    )


def find_unregistered_senders(
    transactions: DataFrame, versions: DataFrame
) -> DataFrame:
    """Aggregate successful transactions by sender and currency for MSISDNs not in any customer version."""
    senders = (
        transactions.filter(succeeded() & col("sender_msisdn").isNotNull())
        .groupBy(col("sender_msisdn").alias("msisdn"), "currency")
        .agg(
            count("*").alias("transactions"),
            total("amount").alias("total_amount"),
            F.min("initiated_at").alias("first_at"),
            F.max("initiated_at").alias("last_at"),
        )
    )
    # Avoid an anti join: Spark would push it below the aggregation, where hot sender keys still cause skew.
    registered = versions.select("msisdn", lit(True).alias("is_registered")).distinct()
    return (
        senders.join(registered, "msisdn", "left")
        .filter(isnull("is_registered"))
        .select(senders.columns)
    )
