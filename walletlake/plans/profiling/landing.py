"""Profile delivered CSV files before ingestion."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit

from walletlake.datasets import CUSTOMERS, DATASETS, TRANSACTIONS, Dataset
from walletlake.functions.measures import total
from walletlake.operators.frames import union_with_label, union_all
from walletlake.plans.layers import CsvLayers
from walletlake.plans.periods import RUN_DATE_SETTING
from walletlake.plans.profiling.columns import infer_column_types, with_inferred_types
from walletlake.plans.profiling.summary import build_anomaly_report
from walletlake.runtime import create_small_dataframe
from walletlake.sources.deliveries import DeliveryReader

# The date by which all late-arriving files for the default period have been delivered.
_LAST_DELIVERY = "2026-04-15"


def read_with_inferred_types(layers: CsvLayers, dataset: Dataset) -> DataFrame:
    """Read a dataset with inferred column types. Phone numbers remain strings."""
    columns = [name for name in dataset.columns if name not in dataset.phones]
    return with_inferred_types(layers.raw(dataset), columns)


def profile_files(layers: CsvLayers, run_date: date | None = None) -> DataFrame:
    """Report failed files and record counts per dataset, nulls per column, and the ten anomaly metrics.

    Birth dates after ``run_date`` (default: today in UTC) count as future dates.
    """
    dataset_names = [dataset.name for dataset in DATASETS]
    placeholders = create_small_dataframe(
        layers.spark, zip(dataset_names), "dataset string"
    )
    file_results = union_all(
        [layers.verdicts().filter(col("dataset").isin(dataset_names)), placeholders]
    )
    by_dataset = file_results.groupBy(col("dataset").alias("item"))
    column_profiles = union_all(
        infer_column_types(layers.raw(dataset), dataset.columns).select(
            concat(lit(f"{dataset.name}."), "column_name").alias("item"),
            (col("row_count") - col("filled_values")).alias("found"),
            "inferred_type",
        )
        for dataset in DATASETS
    )
    as_of = run_date or datetime.now(timezone.utc).date()
    anomalies = build_anomaly_report(
        layers.raw(TRANSACTIONS), layers.raw(CUSTOMERS), layers.registry(), as_of
    )
    sections = {
        "failed_files": by_dataset.agg(count("failure").alias("found")),
        "records": by_dataset.agg(total("rows_read").alias("found")),
        "nulls": column_profiles,
        "anomaly": anomalies.select(col("anomaly").alias("item"), "found", "expected"),
    }
    return union_with_label("section", sections).select(
        "section", "item", "found", "expected", "inferred_type"
    )


def landing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the landing files without ingesting them: failures, row counts, types, nulls and anomalies."""
    layers = CsvLayers(spark, folder, DeliveryReader(spark, folder).landing_files())
    return profile_files(
        layers, date.fromisoformat(spark.conf.get(RUN_DATE_SETTING, _LAST_DELIVERY))
    )
