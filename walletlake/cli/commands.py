"""CLI command handlers. Each takes a lake and the parsed arguments, and returns an exit code."""

from __future__ import annotations

import logging
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from walletlake.datasets import TRANSACTIONS
from walletlake.plans import periods, publishing, warehouse
from walletlake.plans.bronze.zone import BronzeZone
from walletlake.plans.fraud.anomalies import build_anomaly_fact
from walletlake.plans.gold.build import TEST_RESULTS, run_tests, summarize_tables
from walletlake.plans.gold.refresh import refresh_fact
from walletlake.plans.gold.star import Dimensions
from walletlake.plans.lake import Lake
from walletlake.plans.layers import CsvLayers
from walletlake.plans.profiling.landing import profile_files
from walletlake.plans.silver.build import read_cleaned, reconcile_row_counts
from walletlake.plans.silver.incremental import replay_quarantine
from walletlake.plans.silver.validation import ReferenceData
from walletlake.plans.staging.load import export_star, load_catalog, load_database
from walletlake.plans.views import register_views
from walletlake.queries import all_queries
from walletlake.runtime import changed_settings, create_small_dataframe
from walletlake.sources.csv_folders import list_batch_files, list_dataset_files
from walletlake.sources.deliveries import LANDING_SCHEMA, DeliveryReader
from walletlake.sources.folders import Folder
from walletlake.sources.jdbc import SETTINGS_PREFIX, get_configured_database
from walletlake.streaming.alerts import MirrorAlerts, VelocityAlerts
from walletlake.streaming.jobs import StreamJob
from walletlake.streaming.volume import HourlyVolume
from walletlake.streaming.warehouse import (
    BronzeIngest,
    CustomerHistory,
    FactEnrichment,
    SilverUpsert,
)

STREAM_JOBS: dict[str, Callable[[Lake, Namespace], StreamJob]] = {
    BronzeIngest.name: lambda lake, _: BronzeIngest(lake),
    SilverUpsert.name: lambda lake, _: SilverUpsert(
        lake, warehouse.read_bronze_registry(lake)
    ),
    CustomerHistory.name: lambda lake, arguments: CustomerHistory(
        lake, arguments.run_date
    ),
    FactEnrichment.name: lambda lake, _: FactEnrichment(lake, Dimensions.stored(lake)),
    VelocityAlerts.name: lambda lake, _: VelocityAlerts(lake),
    MirrorAlerts.name: lambda lake, _: MirrorAlerts(lake),
    HourlyVolume.name: lambda lake, _: HourlyVolume(lake),
}

_MAX_DISPLAY_ROWS = 100

logger = logging.getLogger(__name__)


def _show(df: DataFrame) -> int:
    df.show(_MAX_DISPLAY_ROWS, truncate=100)
    return 0


def _show_or_write(df: DataFrame, output_path: str | None) -> int:
    if not output_path:
        return _show(df)
    df.write.parquet(output_path)
    return 0


def _report_results(report: DataFrame) -> int:
    """Preview the non-failing rows and print every failure. Return 1 if anything failed, otherwise 0."""
    is_failed = col("status").isin("FAILED", "fail")
    exit_code = 0
    _show(report.filter(~is_failed).orderBy(*report.columns))
    for failure in report.filter(is_failed).orderBy(*report.columns).toLocalIterator():
        print(*(value for value in failure if value is not None), sep="\t")
        exit_code = 1
    return exit_code


def _files(spark: SparkSession, arguments: Namespace) -> DataFrame:
    if arguments.landing:
        return spark.read.schema(LANDING_SCHEMA).parquet(arguments.landing)
    logger.info("To resume after a stop, pass --batch-id %s", arguments.batch_id)
    if arguments.file:
        if len(dict(arguments.file)) < len(arguments.file):
            raise SystemExit("A batch holds one file per dataset.")
        return list_dataset_files(
            spark, dict(arguments.file), arguments.batch_id, arguments.delivery_date
        )
    return list_batch_files(
        Folder(spark, arguments.csv), arguments.batch_id, arguments.delivery_date
    )


def _report_file_results(lake: Lake, files: DataFrame) -> int:
    outcomes = (
        BronzeZone(lake.bronze)
        .outcomes()
        .join(files.select("file_id"), "file_id", "left_semi")
    )
    report_columns = [
        "batch_id",
        "dataset",
        "status",
        "rows_read",
        "output_partition",
        "error_message",
    ]
    return _report_results(outcomes.select(report_columns))


def ingest(lake: Lake, arguments: Namespace) -> int:
    """Ingest a batch of CSV files into bronze."""
    files = _files(lake.spark, arguments)
    BronzeZone(lake.bronze).ingest(files)
    return _report_file_results(lake, files)


def silver(lake: Lake, arguments: Namespace) -> int:
    """Clean bronze data, writing valid records to silver and rejected records to quarantine."""
    warehouse.clean_bronze(lake, arguments.run_date, arguments.incremental)
    return _show(reconcile_row_counts(lake, BronzeZone(lake.bronze).raw))


def replay(lake: Lake, arguments: Namespace) -> int:
    """Reprocess quarantined transactions whose agent record arrived late."""
    outcomes = replay_quarantine(lake, warehouse.read_bronze_registry(lake))
    return _show(outcomes.groupBy("outcome").count())


def stage(lake: Lake, arguments: Namespace) -> int:
    """Overwrite the staging tables in the Spark catalog."""
    return _report_results(load_catalog(lake, arguments.schema))


def export(lake: Lake, arguments: Namespace) -> int:
    """Overwrite the staging tables, and optionally the star schema, in a relational database."""
    database = get_configured_database(lake.spark)
    if database is None:
        raise SystemExit(
            f"Name the database in the Spark setting {SETTINGS_PREFIX}url."
        )
    report = load_database(lake, database, arguments.schema)
    if arguments.gold_schema:
        report = report.unionByName(export_star(lake, database, arguments.gold_schema))
    return _report_results(report)


def gold(lake: Lake, arguments: Namespace) -> int:
    """Update the customer history and rebuild the star schema from staging."""
    warehouse.build_gold(lake, arguments.snapshot_at, arguments.calendar)
    return _show(summarize_tables(lake))


def refresh(lake: Lake, arguments: Namespace) -> int:
    """Incrementally refresh the fact table, validating against the agent and operator dimensions."""
    raw = BronzeZone(lake.bronze).raw(TRANSACTIONS)
    dimensions = Dimensions.stored(lake)
    reference_data = ReferenceData(dimensions.agents, dimensions.operators)
    daily_changes = refresh_fact(
        lake, raw, arguments.loaded_through, reference_data, dimensions
    )
    return _show(
        daily_changes.filter("rows_added + rows_removed > 0").orderBy(
            "transaction_date"
        )
    )


def anomalies(lake: Lake, arguments: Namespace) -> int:
    """Rebuild the gold anomaly table of rejected, mirrored and high-velocity transactions."""
    cleaned = read_cleaned(lake, TRANSACTIONS)
    operators = lake.gold("dim_operator").read()
    return _show(
        build_anomaly_fact(lake, cleaned, operators).groupBy("anomaly_type").count()
    )


def check(lake: Lake, arguments: Namespace) -> int:
    """Run the data quality tests on the star schema."""
    return _report_results(run_tests(lake))


def run(lake: Lake, arguments: Namespace) -> int:
    """Run the full pipeline from CSV ingestion to data quality tests, skipping completed stages."""
    files = _files(lake.spark, arguments)
    for stage_name in warehouse.run_stages(
        lake,
        files,
        arguments.run_date,
        arguments.snapshot_at,
        arguments.schema,
        arguments.calendar,
    ):
        logger.info("Finished the %s stage", stage_name)
    return max(
        _report_file_results(lake, files),
        _report_results(lake.report(TEST_RESULTS).read()),
    )


def stream(lake: Lake, arguments: Namespace) -> int:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    job = STREAM_JOBS[arguments.job](lake, arguments)
    job.start(
        Folder(lake.spark, arguments.inbox), arguments.every, arguments.most_bytes
    ).awaitTermination()
    return 0


def query(lake: Lake, arguments: Namespace) -> int:
    """Run a predefined query on a lake, a folder of source tables or a folder of CSV files."""
    config_keys = (periods.START_SETTING, periods.END_SETTING, periods.RUN_DATE_SETTING)
    overrides = {
        key: str(day)
        for key, day in zip(config_keys, (*arguments.period, arguments.run_date))
        if day
    }
    with changed_settings(lake.spark, overrides):
        return _show_or_write(
            all_queries()[arguments.name](lake.spark, lake.root.path), arguments.output
        )


def profile(lake: Lake, arguments: Namespace) -> int:
    """Profile the five CSV files in a folder, or its table of landing files, without ingesting them."""
    if (lake.root / "landing_files.parquet").exists():
        files = DeliveryReader(lake.spark, lake.root.path).landing_files()
    else:
        files = list_batch_files(lake.root, "", arguments.run_date)
    report = profile_files(
        CsvLayers(lake.spark, lake.root.path, files), arguments.run_date
    )
    return _show_or_write(report, arguments.output)


def rollback(lake: Lake, arguments: Namespace) -> int:
    """Roll back batches in bronze, and rebuild silver and quarantine without them."""
    batches = create_small_dataframe(
        lake.spark, zip(arguments.batch_ids), "batch_id string"
    )
    warehouse.roll_back_batches(lake, batches, arguments.run_date)
    return _show(reconcile_row_counts(lake, BronzeZone(lake.bronze).raw))


def publish(lake: Lake, arguments: Namespace) -> int:
    """Register the lake's tables in the Spark catalog; later commands keep the entries up to date."""
    for layer, table in publishing.publish(lake, arguments.prefix):
        print(f"{arguments.prefix}_{layer}.{table}")
    return 0


def sql(lake: Lake, arguments: Namespace) -> int:
    """Run a Spark SQL statement on the lake's tables; SHOW VIEWS lists them."""
    register_views(lake)
    return _show_or_write(lake.spark.sql(arguments.statement), arguments.output)


def folders(lake: Lake, arguments: Namespace) -> int:
    """List each table's current Parquet folders, or the folders that are no longer referenced."""
    for table in (BronzeZone(lake.bronze), *lake.tables().values()):
        for location in (
            table.unused_folders() if arguments.unused else table.locations()
        ):
            print(location)
    return 0


COMMANDS = (
    ingest,
    silver,
    replay,
    stage,
    export,
    gold,
    refresh,
    anomalies,
    check,
    run,
    stream,
    rollback,
    publish,
    profile,
    query,
    sql,
    folders,
)
# After these commands, published catalog entries must be updated to point at the new files.
MUTATING_COMMANDS = (silver, replay, gold, refresh, run, stream, rollback)
