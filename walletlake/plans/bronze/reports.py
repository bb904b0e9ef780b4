"""Inventory, batch status and header drift reports for the bronze zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    sort_array,
    when,
)

from walletlake.plans.bronze.zone import BronzeZone
from walletlake.sources.csv_files import expected_header


def summarize_inventory(bronze: BronzeZone) -> DataFrame:
    """Count the stored batches and records per dataset and ingestion date."""
    return (
        bronze.lineage()
        .groupBy("dataset", "ingestion_date")
        .agg(
            count_distinct("_batch_id").alias("batches"), count("*").alias("row_count")
        )
    )


def summarize_batches(bronze: BronzeZone) -> DataFrame:
    """Return file counts, stored row count and status per batch. A batch fails if any of its files did."""
    is_failed = col("status") == "FAILED"
    file_stats = (
        bronze.outcomes()
        .groupBy("batch_id")
        .agg(
            count_if(~is_failed).alias("files_ingested"),
            count_if(is_failed).alias("files_failed"),
            sort_array(collect_set(when(is_failed, col("dataset")))).alias(
                "failed_datasets"
            ),
        )
    )
    row_counts = bronze.lineage().groupBy(col("_batch_id").alias("batch_id")).count()
    return file_stats.join(row_counts, "batch_id", "left").select(
        "batch_id",
        "files_ingested",
        "files_failed",
        coalesce("count", lit(0)).alias("rows_stored"),
        "failed_datasets",
        when(col("files_failed") > 0, "FAILED").otherwise("SUCCESS").alias("status"),
    )


def detect_header_drift(bronze: BronzeZone) -> DataFrame:
    """Group accepted files with an unexpected header by dataset and by how the header differs."""
    header = col("unusual_header")
    expected = expected_header()
    is_reordered = array_intersect(header, expected) != array_intersect(
        expected, header
    )
    return (
        bronze.outcomes()
        .filter(header != expected)
        .groupBy(
            "dataset",
            array_except(expected, header).alias("missing_columns"),
            array_sort(array_except(header, expected)).alias("unknown_columns"),
            is_reordered.alias("is_reordered"),
        )
        .agg(
            count("*").alias("files"),
            F.sum("rows_read").alias("row_count"),
            F.min("delivery_date").alias("first_delivery"),
            F.max("delivery_date").alias("last_delivery"),
        )
    )
