"""Conversion to the reporting currency, XOF."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    least,
    lit,
    sequence,
    trunc,
    when,
)

from walletlake.datasets import FX_RATES
from walletlake.functions.times import utc_date
from walletlake.operators.dedup import keep_latest
from walletlake.operators.joins import balanced_join, is_valid_at
from walletlake.plans.silver.cleaning import parse_columns


def get_daily_rates(raw_rates: DataFrame) -> DataFrame:
    """Return the most recently delivered valid rate for each day, breaking ties by lowest rate."""
    rates = parse_columns(raw_rates, FX_RATES).filter(col("exchange_rate") > 0).dropna()
    return keep_latest(rates, ["rate_date"], ["delivery_date"]).drop("delivery_date")


def convert_to_reporting_currency(
    transactions: DataFrame, rates: DataFrame
) -> DataFrame:
    """Convert GNF amounts to XOF using the latest daily rate on or before the transaction date.

    Each rate is exploded over the months in which it applies, so the lookup is an equi-join against
    at most one month of rates. The unpartitioned window holds only one row per day.
    """
    rate_periods = rates.select(
        col("rate_date").alias("valid_from"),
        lead("rate_date").over(Window.orderBy("rate_date")).alias("valid_to"),
        "exchange_rate",
    )
    period_end = coalesce("valid_to", "valid_from")
    months = sequence(
        trunc("valid_from", "month"), period_end, expr("interval 1 month")
    )
    transaction_date = utc_date("initiated_at")
    currency = col("currency")
    max_rate_date = rates.agg(F.max("rate_date")).first()[0]
    month = when(
        currency == "GNF", trunc(least(transaction_date, lit(max_rate_date)), "month")
    )
    rate = when(currency == "XOF", 1.0).otherwise(col("exchange_rate"))
    return balanced_join(
        transactions.select(
            "transaction_id", currency, "amount", "initiated_at", month.alias("month")
        ),
        rate_periods.withColumn("month", explode(months)),
        ["month"],
        where=is_valid_at(transaction_date),
    ).select(
        "transaction_id",
        currency,
        "amount",
        col("valid_from").alias("rate_date"),
        rate.alias("exchange_rate"),
        (col("amount") * rate).alias("amount_xof"),
    )
