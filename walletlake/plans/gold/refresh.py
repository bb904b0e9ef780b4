"""Incrementally refresh a date-partitioned fact table with new, late and corrected transactions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct

from walletlake.datasets import TRANSACTIONS
from walletlake.operators.frames import (
    collect_distinct_days,
    union_with_label,
    union_all,
)
from walletlake.operators.joins import balanced_join
from walletlake.operators.sieve import semi_join, anti_join
from walletlake.plans.gold.star import Dimensions, transaction_fact
from walletlake.plans.lake import Lake
from walletlake.plans.silver.cleaning import get_latest_versions, parse_and_normalize
from walletlake.plans.silver.validation import ReferenceData
from walletlake.runtime import can_broadcast, materialize

_ID = [TRANSACTIONS.key]
_DAY = "transaction_date"


def _build_facts(
    raw_df: DataFrame, reference_data: ReferenceData, dimensions: Dimensions
) -> DataFrame:
    valid_df = reference_data.accept(get_latest_versions(raw_df, TRANSACTIONS), raw_df)
    return transaction_fact(
        valid_df, dimensions, weigh=parse_and_normalize(raw_df, TRANSACTIONS)
    )


def load_fact(
    lake: Lake, raw_df: DataFrame, reference_data: ReferenceData, dimensions: Dimensions
) -> None:
    """Run a full load of the date-partitioned fact table from raw transactions."""
    lake.fact_by_day().replace(_build_facts(raw_df, reference_data, dimensions))


def refresh_fact(
    lake: Lake,
    raw_df: DataFrame,
    loaded_through: date,
    reference_data: ReferenceData,
    dimensions: Dimensions,
) -> DataFrame:
    """Apply the deliveries after ``loaded_through`` and return row counts per day.

    Only transactions in those deliveries are recomputed, and only partitions with changed rows are
    rewritten, so repeating a refresh writes nothing. ``dimensions`` must match the stored facts: a
    new customer version or agent renumbers the surrogate keys and requires a full load.
    """
    table = lake.fact_by_day()
    table.lay_out()
    existing_df = table.read()
    is_new = col("delivery_date") > loaded_through
    affected_ids = materialize(raw_df.filter(is_new).select(_ID).distinct())
    prior_versions = materialize(
        _lookup_rows_by_id(raw_df.filter(~is_new), affected_ids, "delivery_date")
    )
    added_df, removed_df = _diff_rows(
        _build_facts(
            union_all([raw_df.filter(is_new), prior_versions]),
            reference_data,
            dimensions,
        ),
        _lookup_rows_by_id(existing_df, affected_ids, _DAY),
    )
    # Collect dates as strings because a UTC offset can push a timestamp past Python's date.max.
    if changed_dates := collect_distinct_days(
        union_all([added_df, removed_df]), col(_DAY).cast("string")
    ):
        row_key = struct(*_ID, "customer_key").alias("row_key")
        affected_df = table.read(changed_dates).select("*", row_key)
        retained_df = anti_join(
            affected_df, removed_df.select(row_key), "row_key"
        ).drop("row_key")
        table.replace_partitions(added_df, changed_dates, staying=retained_df)
    counts = _count_rows_by_day(
        rows_before=existing_df, rows_added=added_df, rows_removed=removed_df
    )
    rows_after = col("rows_before") + col("rows_added") - col("rows_removed")
    return counts.select(
        _DAY,
        "rows_before",
        rows_after.alias("rows_after"),
        "rows_added",
        "rows_removed",
    )


def _lookup_rows_by_id(df: DataFrame, ids: DataFrame, date_column: str) -> DataFrame:
    """Return the rows whose transaction ID is in ``ids``.

    A narrow scan first finds the matching IDs and their dates, so full rows are read only for those dates.
    """
    partition_value = coalesce(col(date_column).cast("string"), lit(""))
    matched_df = balanced_join(df.select(*_ID, date_column), ids, _ID, "left_semi")
    if not can_broadcast(ids):
        ids = matched_df = materialize(matched_df.distinct())
    return semi_join(
        df.filter(
            partition_value.isin(collect_distinct_days(matched_df, partition_value))
        ),
        ids,
        TRANSACTIONS.key,
    )


def _diff_rows(new_df: DataFrame, old_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows only in ``new_df`` and the rows only in ``old_df``, using a single shuffle."""
    changes = materialize(
        union_all(
            [new_df.withColumn("change", lit(1)), old_df.withColumn("change", lit(-1))]
        )
        .groupBy(old_df.columns)
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
    )
    return changes.filter("change > 0").drop("change"), changes.filter(
        "change < 0"
    ).drop("change")


def _count_rows_by_day(**dfs_by_label: DataFrame) -> DataFrame:
    return (
        union_with_label(
            "kind", {label: df.select(_DAY) for label, df in dfs_by_label.items()}
        )
        .groupBy(_DAY)
        .agg(*[count_if(col("kind") == label).alias(label) for label in dfs_by_label])
    )
