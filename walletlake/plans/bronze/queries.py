"""Ingest a folder's landing files into a scratch bronze zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from walletlake.datasets import TRANSACTIONS
from walletlake.plans.bronze.reports import detect_header_drift, summarize_inventory
from walletlake.plans.bronze.zone import BronzeZone
from walletlake.plans.lake import Lake
from walletlake.sources.deliveries import DeliveryReader


def _ingest_files(files: DataFrame) -> BronzeZone:
    bronze = BronzeZone(Lake.scratch(files.sparkSession).bronze)
    bronze.ingest(files)
    return bronze


def bronze_ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every delivered CSV file and return the ingestion status of each."""
    outcomes = _ingest_files(DeliveryReader(spark, folder).landing_files()).outcomes()
    return outcomes.drop(
        "file_name", "delivery_date", "unusual_header", "error_message"
    )


def bronze_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the transaction files as text with lineage, and read all partitions back."""
    files = (
        DeliveryReader(spark, folder)
        .landing_files()
        .filter(col("dataset") == TRANSACTIONS.name)
    )
    transactions = _ingest_files(files).read(TRANSACTIONS.name)
    return transactions.select(
        *TRANSACTIONS.columns, "_source_file", "_batch_id", "ingestion_date"
    )


def bronze_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report accepted files with missing, unknown or reordered columns. Drift does not fail ingestion."""
    return detect_header_drift(
        _ingest_files(DeliveryReader(spark, folder).landing_files())
    )


def bronze_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate an interrupted ingestion, resume it, rerun it, and return the bronze inventory."""
    files = DeliveryReader(spark, folder).landing_files()
    bronze = BronzeZone(Lake.scratch(spark).bronze)
    files_per_load = files.count() // 2 + 1
    for first_load in bronze.pending_loads(files, files_per_load)[:1]:
        bronze.store(first_load)
    for _ in range(2):
        bronze.ingest(files)
    return summarize_inventory(bronze)
