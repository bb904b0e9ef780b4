"""Point-in-time reports built from customer version history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    struct,
    when,
)

from walletlake.functions.measures import total
from walletlake.functions.times import (
    day_start,
    seconds_between,
    add_duration,
    utc_date,
    utc_month,
)
from walletlake.operators.frames import explode_records
from walletlake.operators.history import with_current_value
from walletlake.operators.joins import is_valid_at
from walletlake.plans.gold.star import with_sender_version
from walletlake.plans.vocabulary import succeeded

INACTIVE_STATUSES = ("SUSPENDED", "CLOSED")


def find_inactive_account_activity(
    transactions: DataFrame, versions: DataFrame
) -> DataFrame:
    """Find customers whose transactions succeeded while their account was suspended or closed."""
    inactive_versions = (
        with_current_value(versions, "customer_id", "customer_status", "status_now")
        .withColumnRenamed("customer_status", "status_then")
        .filter(col("status_then").isin(*INACTIVE_STATUSES))
    )
    keys = ["customer_id", "status_then", "status_now"]
    successful = transactions.filter(succeeded()).select(
        "sender_msisdn", "initiated_at", "amount"
    )
    measures = {
        "transactions": count("*"),
        "first_at": F.min("initiated_at"),
        "last_at": F.max("initiated_at"),
        "largest_amount": F.max("amount"),
    }
    return (
        with_sender_version(successful, inactive_versions, *keys, how="inner")
        .groupBy(keys)
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .select("customer_id", "status_then", *measures, "status_now")
    )


def summarize_kyc_activity(
    transactions: DataFrame, versions: DataFrame, start: date, end: date
) -> DataFrame:
    """Aggregate successful transactions by month, currency, and historical and current KYC level.

    Both ``start`` and ``end`` are inclusive.
    """
    kyc_versions = with_current_value(versions, "customer_id", "kyc_level", "kyc_now")
    successful = transactions.filter(
        succeeded() & utc_date("initiated_at").between(start, end)
    )
    successful = successful.select(
        "sender_msisdn", "initiated_at", "currency", "amount"
    )
    return (
        with_sender_version(
            successful, kyc_versions, "customer_id", "kyc_level", "kyc_now", how="inner"
        )
        .groupBy(
            utc_month("initiated_at").alias("month_start"),
            "currency",
            col("kyc_level").alias("kyc_then"),
            "kyc_now",
        )
        .agg(
            count("*").alias("transactions"),
            count_distinct("customer_id").alias("customers"),
            total("amount").alias("total_amount"),
        )
    )


def transitions(versions: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Count daily value transitions of string ``attributes``, with the mean days spent at the old value."""
    valid_from = col("valid_from")
    window = Window.partitionBy("customer_id").orderBy(valid_from)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    has_changed = {
        name: ~struct(name).eqNullSafe(lag(struct(name)).over(window))
        for name in attributes
    }
    previous_change_at = {
        f"{name}_since": F.max(when(col(f"{name}_is_new"), valid_from)).over(
            preceding_window
        )
        for name in attributes
    }
    changes = explode_records(
        {
            "attribute": name,
            "old_value": col(f"{name}_before"),
            "new_value": col(name),
            "since": when(col(f"{name}_is_new"), col(f"{name}_since")),
        }
        for name in attributes
    )
    days_held = seconds_between("since", valid_from) / timedelta(days=1).total_seconds()
    return (
        versions.withColumns(
            {f"{name}_is_new": has_changed[name] for name in attributes}
        )
        .withColumns({f"{name}_before": lag(name).over(window) for name in attributes})
        .withColumns(previous_change_at)
        .select(valid_from, changes)
        .filter(col("since").isNotNull())
        .groupBy(
            utc_date(valid_from).alias("change_date"),
            "attribute",
            "old_value",
            "new_value",
        )
        .agg(count("*").alias("customers"), avg(days_held).alias("mean_days_held"))
    )


def compute_closing_balances(
    versions: DataFrame, closing_dates: Sequence[date]
) -> DataFrame:
    """Sum balances by country and status as of the last second of each closing date."""
    balance = col("account_balance")
    closing_time = add_duration(day_start("month_end"), timedelta(days=1, seconds=-1))
    return (
        versions.select(
            "*", explode_records({"month_end": day} for day in closing_dates)
        )
        .filter(is_valid_at(closing_time))
        .groupBy("month_end", "country_code", "customer_status")
        .agg(
            count("*").alias("customers"),
            total(balance, balance > 0).alias("funds_held"),
            total(balance, balance < 0).alias("overdrawn"),
            count_if(balance.isNull()).alias("unknown_balances"),
        )
    )
