"""End-to-end pipeline from delivered CSV files to the tested star schema, restartable between stages."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, datetime, timezone
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, trunc

from walletlake.datasets import AGENTS, CUSTOMERS, DATASETS, OPERATORS, TRANSACTIONS
from walletlake.functions.times import utc_midnight
from walletlake.operators.frames import collect_distinct_days, union_all
from walletlake.plans.bronze.zone import BronzeZone
from walletlake.plans.gold.build import (
    FACT,
    TEST_RESULTS,
    build_star,
    run_tests,
    register_staging_views,
)
from walletlake.plans.gold.snapshot import snapshot_customers
from walletlake.plans.lake import Lake
from walletlake.plans.periods import CALENDAR_END, CALENDAR_START, Period
from walletlake.plans.silver.build import build_silver, read_cleaned
from walletlake.plans.silver.incremental import merge_increment
from walletlake.plans.silver.validation import QUARANTINE, SILVER, ReferenceData
from walletlake.plans.staging.load import SCHEMA, load_catalog, scratch_schema
from walletlake.runtime import create_small_dataframe
from walletlake.sources.deliveries import DeliveryReader

_LOAD_METRICS = (
    "files_ingested",
    "files_failed",
    "silver_rows",
    "quarantine_rows",
    "customer_versions",
    "closed_versions",
    "fact_rows",
    "facts_without_customer",
    "failed_tests",
)


def read_bronze_registry(lake: Lake) -> ReferenceData:
    """Return the agent and operator reference data currently in bronze."""
    bronze = BronzeZone(lake.bronze)
    return ReferenceData.from_raw(bronze.raw(AGENTS), bronze.raw(OPERATORS))


def clean_bronze(lake: Lake, run_date: date, incremental: bool = False) -> None:
    """Rebuild silver from bronze. If ``incremental``, merge only the new loads of transactions."""
    bronze = BronzeZone(lake.bronze)
    loads = bronze.loads()
    read_raw = cache(partial(bronze.raw, loads=loads))
    transactions_table = lake.cleaned(TRANSACTIONS)
    if not incremental or not transactions_table.exists():
        build_silver(lake, read_raw, run_date, DATASETS, loads)
        return
    other_datasets = [dataset for dataset in DATASETS if dataset is not TRANSACTIONS]
    build_silver(lake, read_raw, run_date, other_datasets, loads)
    if new_loads := sorted(set(loads) - set(transactions_table.labels())):
        increment_df = bronze.raw(TRANSACTIONS, new_loads)
        merge_increment(lake, increment_df, read_bronze_registry(lake), *new_loads)


def build_gold(
    lake: Lake,
    snapshot_at: datetime | None,
    calendar: tuple[date, date] = (CALENDAR_START, CALENDAR_END),
) -> None:
    """Take a snapshot of the staged customers, by default as of now, then rebuild the star schema."""
    datasets = (TRANSACTIONS, CUSTOMERS, AGENTS, OPERATORS)
    staging = register_staging_views(
        {dataset: lake.staging(dataset).read() for dataset in datasets}
    )
    snapshot_customers(
        lake, staging[CUSTOMERS], snapshot_at or datetime.now(timezone.utc)
    )
    build_star(lake, staging, calendar, by_day=True)


def _stage_all(lake: Lake, schema: str) -> None:
    failures = load_catalog(lake, schema).filter(col("status") == "FAILED").collect()
    if failures:
        raise RuntimeError(
            f"Staging failed for {', '.join(row.dataset for row in failures)}"
        )


def run_stages(
    lake: Lake,
    files_df: DataFrame,
    run_date: date,
    snapshot_at: datetime | None = None,
    schema: str = SCHEMA,
    calendar: tuple[date, date] = (CALENDAR_START, CALENDAR_END),
) -> Iterator[str]:
    """Run the pending stages, yielding each stage's name once its output is written.

    A completed stage writes a marker keyed by the bronze version and the input dates, so a restart
    skips it, while new files or dates rerun every stage. Without ``snapshot_at`` the run timestamp
    is the current time, which is persisted with the markers and reused on restart.
    """
    bronze = BronzeZone(lake.bronze)
    bronze.ingest(files_df)
    yield "bronze"
    run_key = (
        bronze.version(),
        run_date,
        snapshot_at.timestamp() if snapshot_at else "now",
        *calendar,
    )
    marker_folder = lake.root / "progress" / "_".join(map(str, run_key))
    if not (marker_folder / "run_at").exists():
        marker_folder.publish_text(
            "run_at", (snapshot_at or datetime.now(timezone.utc)).isoformat()
        )
    run_at = datetime.fromisoformat(marker_folder.read_text("run_at"))
    stages = {
        "silver": lambda: clean_bronze(lake, run_date),
        "staging": lambda: _stage_all(lake, schema),
        "gold": lambda: build_gold(lake, run_at, calendar),
        "tests": lambda: run_tests(lake),
    }
    for name, run_stage in stages.items():
        if not (marker_folder / name).exists():
            run_stage()
            marker_folder.publish_text(name, "")
            yield name


def build_warehouse_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run an initial load of a scratch lake from the landing files alone, and return its fact table."""
    lake = Lake.scratch(spark)
    files_df = DeliveryReader(spark, folder).landing_files()
    period = Period.of(spark)
    with scratch_schema(spark) as schema:
        list(
            run_stages(
                lake,
                files_df,
                period.run_date,
                utc_midnight(period.start),
                schema,
                period.calendar,
            )
        )
    return lake.gold(FACT).read()


def _compute_load_metrics(lake: Lake, files_df: DataFrame) -> dict[str, int]:
    """Count the ingestion outcomes of ``files_df`` and the current warehouse rows in a single job."""
    outcomes_df = (
        BronzeZone(lake.bronze)
        .outcomes()
        .join(files_df.select("file_id"), "file_id", "left_semi")
    )
    cleaned_table = lake.cleaned(TRANSACTIONS)
    customer_table = lake.gold("dim_customer")
    fact_table = lake.gold(FACT)
    metric_dfs = (
        outcomes_df.filter("status = 'SUCCESS'"),
        outcomes_df.filter("status = 'FAILED'"),
        cleaned_table.read([SILVER]),
        cleaned_table.read([QUARANTINE]),
        customer_table.read(),
        customer_table.read().filter("valid_to IS NOT NULL"),
        fact_table.read(),
        fact_table.read().filter("customer_key IS NULL"),
        lake.report(TEST_RESULTS).read().filter("status = 'fail'"),
    )
    labels_df = union_all(
        df.select(lit(name).alias("name"))
        for name, df in zip(_LOAD_METRICS, metric_dfs)
    )
    return dict.fromkeys(_LOAD_METRICS, 0) | dict(
        labels_df.groupBy("name").count().collect()
    )


def warehouse_load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing files into a scratch lake month by month, and return the metrics for each load."""
    lake = Lake.scratch(spark)
    landing_df = DeliveryReader(spark, folder).landing_files()
    period = Period.of(spark)
    month = trunc("delivery_date", "month")
    history = []
    with scratch_schema(spark) as schema:
        for month_start in collect_distinct_days(landing_df, month):
            files_df = landing_df.filter(month == month_start)
            list(
                run_stages(
                    lake,
                    files_df,
                    period.run_date,
                    utc_midnight(month_start),
                    schema,
                    period.calendar,
                )
            )
            history.append(
                (month_start, *_compute_load_metrics(lake, files_df).values())
            )
    columns = ["load_month date", *(f"{name} bigint" for name in _LOAD_METRICS)]
    return create_small_dataframe(spark, history, ", ".join(columns))


def roll_back_batches(lake: Lake, batches_df: DataFrame, run_date: date) -> None:
    """Roll back each ``batch_id`` in bronze, and rebuild silver and quarantine from the remaining batches."""
    BronzeZone(lake.bronze).withdraw(batches_df)
    clean_bronze(lake, run_date)


def batch_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back every batch with a failed file in a scratch lake, and report the effect on each transaction."""
    lake = Lake.scratch(spark)
    run_date = Period.of(spark).run_date
    key = TRANSACTIONS.key
    bronze = BronzeZone(lake.bronze)
    bronze.ingest(DeliveryReader(spark, folder).landing_files())
    clean_bronze(lake, run_date)
    before_df = (
        read_cleaned(lake, TRANSACTIONS)
        .select(key, "layer", "rows_seen")
        .dropna(subset=[key])
    )
    roll_back_batches(lake, bronze.outcomes().filter("status = 'FAILED'"), run_date)
    joined_df = before_df.toDF(key, "layer_before", "rows_before").join(
        read_cleaned(lake, TRANSACTIONS), key, "left"
    )
    return joined_df.select(
        key,
        "layer_before",
        col("layer").alias("layer_after"),
        "initiated_at",
        "amount",
        "transaction_status",
        (col("rows_before") - coalesce("rows_seen", lit(0))).alias("withdrawn_rows"),
    )
