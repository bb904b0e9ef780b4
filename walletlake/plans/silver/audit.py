"""Silver audit reports: change feed, reconciliation, parse failures, rejections and arrival lag."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    posexplode,
    regexp_replace,
    size,
    struct,
    when,
)

from walletlake.datasets import OPERATORS, TRANSACTIONS, Dataset
from walletlake.functions.measures import percent, total
from walletlake.functions.times import day_start, utc_date
from walletlake.operators.dedup import keep_latest_with_aggregates
from walletlake.operators.frames import explode_records, union_with_label, union_all
from walletlake.operators.history import to_versions
from walletlake.operators.joins import point_in_time_join
from walletlake.operators.rules import passes_rules
from walletlake.plans.silver.cleaning import (
    get_latest_versions,
    drop_null_keys,
    parse_columns,
    get_column_parsers,
    parse_and_normalize,
)
from walletlake.plans.silver.validation import (
    QUARANTINE,
    REASONS_COLUMN,
    SILVER,
    ReferenceData,
    transaction_rules,
)


def build_change_feed(raw: DataFrame, reference_data: ReferenceData) -> DataFrame:
    """Return the inserts, updates and deletes that each daily delivery applied to silver.

    Each transaction is first deduplicated to one version per day, which bounds its window partition.
    """
    window = Window.partitionBy("transaction_id").orderBy("delivery_date")
    running_max_initiated_at = F.max("initiated_at").over(window)
    applied_versions = (
        get_latest_versions(raw, TRANSACTIONS, per=["delivery_date"])
        .withColumn("wins", col("initiated_at").eqNullSafe(running_max_initiated_at))
        .filter("wins")
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "INSERT").when(new.isNull(), "DELETE").otherwise("UPDATE")
    )
    return (
        reference_data.annotate(applied_versions, raw)
        .withColumn(
            "new",
            when(passes_rules(transaction_rules()), struct(*TRANSACTIONS.columns)),
        )
        .withColumn("old", lag(new).over(window))
        .filter(~new.eqNullSafe(old))
        .select(
            "delivery_date",
            "transaction_id",
            change_type.alias("change_type"),
            old["amount"].alias("old_amount"),
            new["amount"].alias("new_amount"),
            old["transaction_status"].alias("old_status"),
            new["transaction_status"].alias("new_status"),
        )
    )


def reconcile(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Break down each delivery's row counts and amounts into silver, quarantine and superseded.

    Rows are counted per amount so that superseded totals come from subtracting integer counts. This
    avoids both a join and the precision loss of subtracting large sums.
    """
    keys = ["delivery_date", "currency", "amount"]
    layer = col("layer")
    amount = col("amount")
    row_count = col("rows")
    counts_by_amount = (
        union_all(
            [
                parse_columns(raw.select(keys), TRANSACTIONS),
                cleaned.select(*keys, layer),
            ]
        )
        .groupBy(keys)
        .agg(
            count_if(layer == SILVER).alias("SILVER"),
            count_if(layer == QUARANTINE).alias("QUARANTINE"),
            (count_if(layer.isNull()) - count(layer)).alias("SUPERSEDED"),
        )
    )
    outcomes = explode_records(
        {"fate": outcome, "rows": col(outcome)}
        for outcome in ("SILVER", "QUARANTINE", "SUPERSEDED")
    )
    return (
        counts_by_amount.select(*keys, outcomes)
        .filter(row_count != 0)
        .groupBy("delivery_date", "currency", "fate")
        .agg(
            F.sum(row_count).alias("row_count"),
            total(row_count, amount.isNull()).alias("no_amount_rows"),
            total(amount * row_count, amount > 0).alias("positive_amount"),
            total(amount * row_count, amount < 0).alias("negative_amount"),
        )
    )


def summarize_rejection_reasons(quarantines: Mapping[str, DataFrame]) -> DataFrame:
    """Count rejected rows by dataset, country and reason, and how many failed for that reason alone."""
    projected = {
        name: df.select("country_code", REASONS_COLUMN)
        for name, df in quarantines.items()
    }
    quarantined_count = F.sum("first_reasons").over(
        Window.partitionBy("dataset", "country_code")
    )
    return (
        union_with_label("dataset", projected)
        .select("*", posexplode(REASONS_COLUMN).alias("position", "reason"))
        .groupBy("dataset", "country_code", "reason")
        .agg(
            count("*").alias("rejected_rows"),
            count_if(size(REASONS_COLUMN) == 1).alias("sole_reason_rows"),
            count_if(col("position") == 0).alias("first_reasons"),
        )
        .withColumn(
            "pct_of_quarantine", percent(col("rejected_rows"), quarantined_count)
        )
        .drop("first_reasons")
    )


def compute_arrival_lags(raw: DataFrame, reference_data: ReferenceData) -> DataFrame:
    """Count each operator's valid transactions by the lag in days from initiation to first delivery."""
    parsed = parse_and_normalize(
        drop_null_keys(raw, TRANSACTIONS), TRANSACTIONS
    ).withColumn("first_delivery", col("delivery_date"))
    latest = keep_latest_with_aggregates(
        parsed, [TRANSACTIONS.key], TRANSACTIONS.recency, first_delivery=F.min
    )
    lag_days = datediff("first_delivery", utc_date("initiated_at"))
    operator_window = Window.partitionBy("operator_code")
    cumulative_count = F.sum("transactions").over(operator_window.orderBy("lag_days"))
    return (
        reference_data.accept(latest, raw)
        .filter(col("initiated_at").isNotNull())
        .groupBy("operator_code", lag_days.alias("lag_days"))
        .agg(count("*").alias("transactions"))
        .withColumn(
            "arrived_share",
            cumulative_count / F.sum("transactions").over(operator_window),
        )
    )


def count_parse_failures(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Count non-null raw values that parse to null, by column and text pattern.

    The pattern replaces each run of digits with ``9`` and each run of ASCII letters with ``a``, so
    values from the same faulty export format are grouped into one row.
    """
    parse_failures = explode_records(
        {"column_name": name, "text": when(parser(col(name)).isNull(), col(name))}
        for name, parser in get_column_parsers(dataset).items()
    )
    text_pattern = regexp_replace(
        regexp_replace("text", "[0-9]+", "9"), "[A-Za-z]+", "a"
    )
    return (
        raw.select("delivery_date", parse_failures)
        .filter(col("text").isNotNull())
        .groupBy("column_name", text_pattern.alias("text_shape"))
        .agg(
            count("*").alias("row_count"),
            F.min("text").alias("example"),
            F.min("delivery_date").alias("first_delivery"),
            F.max("delivery_date").alias("last_delivery"),
        )
    )


def find_limit_verdict_changes(
    cleaned: DataFrame, raw_operators: DataFrame
) -> DataFrame:
    """Find transactions whose daily limit check differs between the historical and the current limit.

    Cleaning applies each operator's latest limit to all its history. Here a limit is effective from the
    start of its delivery date; transactions before the first delivery are excluded.
    """
    limit_snapshots = get_latest_versions(
        raw_operators, OPERATORS, per=["delivery_date"]
    ).select(
        OPERATORS.key,
        col("transaction_limit_daily").alias("limit_then"),
        day_start("delivery_date").alias("valid_from"),
    )
    limit_versions = to_versions(limit_snapshots, OPERATORS.key, ["limit_then"])
    transaction_cols = [
        "transaction_id",
        OPERATORS.key,
        "initiated_at",
        "amount",
        "layer",
    ]
    current_limit = col("transaction_limit_daily").alias("limit_now")
    transactions = drop_null_keys(cleaned, TRANSACTIONS).select(
        *transaction_cols, current_limit
    )

    def exceeds_limit(limit_col: str) -> Column:
        return coalesce(col("amount") > col(limit_col), lit(False))

    return (
        point_in_time_join(
            transactions, limit_versions, OPERATORS.key, "initiated_at", "inner"
        )
        .filter(exceeds_limit("limit_then") != exceeds_limit("limit_now"))
        .select(*transaction_cols, "limit_then", "limit_now")
    )
