"""Volume, latency and failure metrics for clean transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    unix_date,
    when,
)

from walletlake.functions.measures import distinct_sketch, total
from walletlake.functions.parsing import as_number
from walletlake.functions.times import seconds_between, utc_date
from walletlake.operators.ordered import exact_median
from walletlake.plans.silver.validation import filter_known_operators
from walletlake.plans.vocabulary import has_status, succeeded
from walletlake.runtime import ensure_materialized

# A spike requires at least SPIKE_MIN_ATTEMPTS attempts in a day and a failure rate above
# SPIKE_FACTOR times the rate over the preceding BASELINE_DAYS.
SPIKE_MIN_ATTEMPTS = 20
SPIKE_FACTOR = 2
BASELINE_DAYS = 7

# Relative rank error is at most 1/2,000. The sketch is kept small because each task shuffles one per group.
_QUANTILE_ACCURACY = 2_000


def compute_daily_kpis(transactions: DataFrame) -> DataFrame:
    """Compute counts, volume, fees and exact median duration by day, operator and currency."""
    keys = ["transaction_date", "operator_code", "currency"]
    duration_seconds = seconds_between("initiated_at", "completed_at")
    df = ensure_materialized(
        transactions.withColumn("transaction_date", utc_date("initiated_at")).select(
            *keys,
            "transaction_status",
            "sender_msisdn",
            "amount",
            as_number(col("fees")).alias("fees"),
            when(succeeded() & (duration_seconds >= 0), duration_seconds).alias(
                "seconds"
            ),
        )
    )
    totals = df.groupBy(keys).agg(
        count("*").alias("transactions"),
        count_if(succeeded()).alias("succeeded"),
        count_if(has_status("FAILED")).alias("failed"),
        count_if(has_status("PENDING")).alias("pending"),
        count_distinct("sender_msisdn").alias("active_senders"),
        total("amount", succeeded()).alias("success_amount"),
        total("fees", succeeded()).alias("success_fees"),
    )
    join_key = struct(*keys).alias("group")
    medians = exact_median(df, keys, "seconds").select(
        join_key, col("median").alias("median_seconds")
    )
    return totals.select("*", join_key).join(medians, "group", "left").drop("group")


def detect_failure_spikes(transactions: DataFrame, operators: DataFrame) -> DataFrame:
    """Compare each operator's daily failure rate with the preceding week and report its most frequent error."""
    is_failed = has_status("FAILED")
    row_count = col("rows")
    attempts = col("attempts")
    failures = col("failures")
    completed = transactions.filter(
        has_status("SUCCESS", "FAILED") & col("initiated_at").isNotNull()
    )
    top_error = F.min(when(col("error").isNotNull(), struct(-row_count, "error")))[
        "error"
    ]
    operator_window = Window.partitionBy("operator_code").orderBy(
        unix_date("transaction_date")
    )
    baseline_window = operator_window.rangeBetween(-BASELINE_DAYS, -1)
    failure_rate = failures / attempts
    baseline_rate = F.sum(failures).over(baseline_window) / F.sum(attempts).over(
        baseline_window
    )
    is_spike = (attempts >= SPIKE_MIN_ATTEMPTS) & (
        failure_rate > SPIKE_FACTOR * baseline_rate
    )
    return (
        filter_known_operators(completed, operators)
        .groupBy(
            "operator_code",
            utc_date("initiated_at").alias("transaction_date"),
            when(is_failed, col("error_code")).alias("error"),
        )
        .agg(count("*").alias("rows"), count_if(is_failed).alias("failures"))
        .groupBy("operator_code", "transaction_date")
        .agg(
            F.sum(row_count).alias("attempts"),
            F.sum(failures).alias("failures"),
            top_error.alias("top_error"),
        )
        .select(
            "operator_code",
            "transaction_date",
            attempts,
            failures,
            failure_rate.alias("failure_rate"),
            baseline_rate.alias("baseline_rate"),
            coalesce(is_spike, lit(False)).alias("is_spike"),
            "top_error",
        )
    )


def compute_volume_subtotals(transactions: DataFrame) -> DataFrame:
    """Roll up successful transactions by currency, country, type and channel, with no cross-currency total."""
    keys = ["currency", "country_code", "transaction_type", "channel"]
    return (
        transactions.filter(succeeded())
        .groupBy(*keys, "sender_msisdn")
        .agg(count("*").alias("rows"), F.sum("amount").alias("amount"))
        .groupingSets([keys[:depth] for depth in range(1, len(keys) + 1)], *keys)
        .agg(
            (len(keys) - bit_count(grouping_id())).alias("detail_level"),
            F.sum("rows").alias("transactions"),
            count_distinct("sender_msisdn").alias("senders"),
            total("amount").alias("total_amount"),
        )
        .select("detail_level", *keys, "transactions", "senders", "total_amount")
    )


def estimate_active_wallets(transactions: DataFrame, operators: DataFrame) -> DataFrame:
    """Estimate each operator's daily and rolling 30-day distinct senders from daily HyperLogLog sketches."""
    successful = transactions.filter(succeeded()).dropna(
        subset=["sender_msisdn", "initiated_at"]
    )
    operator_window = Window.partitionBy("operator_code").orderBy(
        unix_date("activity_date")
    )
    sketch_30d = hll_union_agg("senders").over(operator_window.rangeBetween(-29, 0))
    return (
        filter_known_operators(successful, operators)
        .groupBy("operator_code", utc_date("initiated_at").alias("activity_date"))
        .agg(
            count("*").alias("transactions"),
            distinct_sketch("sender_msisdn").alias("senders"),
        )
        .withColumn("daily_wallets", hll_sketch_estimate("senders"))
        .withColumn("wallets_30d", hll_sketch_estimate(sketch_30d))
        .drop("senders")
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts by operator, currency and transaction type."""
    keys = ["operator_code", "currency", "transaction_type"]
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = approx_percentile(
        "amount", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        transactions.filter(col("amount").isNotNull())
        .groupBy(keys)
        .agg(
            count("*").alias("transactions"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
            F.max("amount").alias("max_amount"),
        )
    )
