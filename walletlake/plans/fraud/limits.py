"""Detect senders whose successful transaction totals exceed their operator's limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct

from walletlake.functions.measures import from_cents, to_cents
from walletlake.functions.times import utc_date, utc_month
from walletlake.operators.joins import balanced_join
from walletlake.operators.ordered import with_running_totals
from walletlake.plans.vocabulary import succeeded
from walletlake.runtime import ensure_materialized


def _get_spending(transactions: DataFrame) -> DataFrame:
    successful = transactions.filter(succeeded()).dropna(
        subset=["sender_msisdn", "amount", "initiated_at"]
    )
    return successful.withColumn("cents", to_cents(col("amount")))


def find_daily_limit_breaches(
    transactions: DataFrame, operators: DataFrame
) -> DataFrame:
    """Find the days when a sender's total with an operator exceeds that operator's daily limit."""
    daily_totals = (
        _get_spending(transactions)
        .groupBy(
            "sender_msisdn",
            "operator_code",
            utc_date("initiated_at").alias("transaction_date"),
        )
        .agg(
            count("*").alias("transactions"),
            from_cents(F.sum("cents")).alias("total_amount"),
            F.max("amount").alias("largest_amount"),
        )
    )
    limits = operators.select(
        "operator_code", col("transaction_limit_daily").alias("daily_limit")
    )
    exceeds_limit = col("total_amount") > col("daily_limit")
    return balanced_join(
        daily_totals, limits, ["operator_code"], "inner", where=exceeds_limit
    )


def find_monthly_limit_crossings(
    transactions: DataFrame, operators: DataFrame
) -> DataFrame:
    """Find the first transaction at which a sender's month-to-date total exceeds the operator's limit.

    Cleaned amounts are never negative, so only months whose final total exceeds the limit need sorting.
    """
    keys = ["sender_msisdn", "operator_code", "month_start"]
    order_by = ["initiated_at", "transaction_id"]
    limit = col("transaction_limit_monthly")
    spending = _get_spending(transactions).withColumn(
        "month_start", utc_month("initiated_at")
    )
    spending = ensure_materialized(spending.select(*keys, *order_by, "cents"))
    breached_months = balanced_join(
        spending.groupBy(keys).agg(from_cents(F.sum("cents")).alias("month_total")),
        operators.select("operator_code", limit),
        ["operator_code"],
        "inner",
        where=col("month_total") > limit,
    )
    spending = balanced_join(spending, breached_months, keys, "inner").withColumn(
        "rows", lit(1)
    )
    running_totals = with_running_totals(spending, keys, order_by, ["cents", "rows"])
    running_totals = running_totals.filter(from_cents(col("running_cents")) > limit)
    crossing = struct(
        "transaction_id",
        col("initiated_at").alias("crossed_at"),
        from_cents(col("running_cents")).alias("total_at_crossing"),
        (col("total_rows") - col("running_rows")).alias("later_transactions"),
        "month_total",
    )
    first_crossings = running_totals.groupBy(keys).agg(
        min_by(crossing, "running_rows").alias("crossing")
    )
    return first_crossings.select(*keys, "crossing.*")
