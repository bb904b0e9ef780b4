"""Reports on current customers. Activity on a shared MSISDN is attributed in full to each customer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    trunc,
    when,
    year,
)

from walletlake.functions.times import utc_midnight, utc_date, utc_month
from walletlake.operators.frames import explode_records
from walletlake.operators.joins import balanced_join
from walletlake.plans.vocabulary import succeeded

DORMANT_AFTER = timedelta(days=30)


def summarize_customer_activity(
    customers: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate each customer's sent and received transactions before ``as_of`` and flag dormant accounts."""
    sender = col("sender_msisdn")
    receiver = col("receiver_msisdn")
    is_sender = col("sends")
    initiated_at = col("initiated_at")
    counterparty = col("other")
    legs = explode_records(
        [
            {"msisdn": sender, "other": receiver, "sends": True},
            {"msisdn": receiver, "other": sender, "sends": False},
        ]
    )
    counts = {
        "sent": count_if(is_sender),
        "received": count_if(~is_sender),
        "counterparties": count_distinct(
            when(counterparty != col("msisdn"), counterparty)
        ),
        "active_days": count_distinct(utc_date(initiated_at)),
    }
    wallet_activity = (
        transactions.filter(succeeded() & (initiated_at < utc_midnight(as_of)))
        .select(initiated_at, legs)
        .filter(col("msisdn").isNotNull())
        .groupBy("msisdn")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.max(when(is_sender, initiated_at)).alias("last_sent_at"),
        )
    )
    is_dormant = coalesce(
        col("last_sent_at") < utc_midnight(as_of) - DORMANT_AFTER, lit(True)
    )
    return balanced_join(
        customers.select("customer_id", "msisdn"), wallet_activity, ["msisdn"]
    ).select(
        "customer_id",
        *[coalesce(name, lit(0)).alias(name) for name in counts],
        "last_sent_at",
        is_dormant.alias("is_dormant"),
    )


def retention(
    customers: DataFrame, transactions: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Compute the share of each registration cohort that sent a successful transaction in each month."""
    activity_flags = (
        transactions.filter(succeeded())
        .select(
            col("sender_msisdn").alias("msisdn"),
            utc_month("initiated_at").alias("month"),
        )
        .groupBy("msisdn")
        .agg(
            *[
                bool_or(col("month") == month).alias(f"in_{month:%Y%m}")
                for month in months
            ]
        )
    )
    cohort = col("cohort_month")
    members = customers.select(
        trunc("registration_date", "month").alias("cohort_month"), "msisdn"
    )
    cohort_counts = (
        balanced_join(members.filter(cohort.isNotNull()), activity_flags, ["msisdn"])
        .groupBy(cohort)
        .agg(
            F.count("*").alias("size"),
            *[count_if(name).alias(name) for name in activity_flags.columns[1:]],
        )
    )
    monthly_retention = explode_records(
        {
            "activity_month": month,
            "months_since": (month.year - year(cohort)) * 12
            + month.month
            - F.month(cohort),
            "cohort_size": col("size"),
            "active_customers": col(name),
            "retention": col(name) / col("size"),
        }
        for month, name in zip(months, activity_flags.columns[1:])
    )
    return cohort_counts.select(cohort, monthly_retention).filter(
        col("months_since") >= 0
    )
