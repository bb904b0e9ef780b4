"""Build the gold tables from a folder's raw tables, in a scratch lake, and audit them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from walletlake.datasets import AGENTS, CUSTOMERS, OPERATORS, TRANSACTIONS
from walletlake.operators.frames import collect_distinct_days
from walletlake.plans.gold import audit, build, refresh, snapshot, star
from walletlake.plans.lake import Lake
from walletlake.plans.layers import open_layers
from walletlake.plans.periods import Period
from walletlake.sources.deliveries import DeliveryReader


def _write_and_read_back(table_name: str, df: DataFrame) -> DataFrame:
    table = Lake.scratch(df.sparkSession).gold(table_name)
    table.replace(df)
    return table.read()


def _build_gold_lake(spark: SparkSession, folder: str) -> Lake:
    layers = open_layers(spark, folder)
    lake = Lake.scratch(spark)
    extracts = layers.deliveries.customer_extracts()
    delivery_dates = collect_distinct_days(extracts, "delivery_date")
    latest_extract = extracts.filter(
        col("delivery_date") == max(delivery_dates, default=None)
    )
    staging = build.register_staging_views(
        {
            CUSTOMERS: snapshot.clean_extracts(
                latest_extract, Period.of(spark).run_date
            ),
            **{
                dataset: layers.silver(dataset)
                for dataset in (TRANSACTIONS, AGENTS, OPERATORS)
            },
        }
    )
    snapshot.snapshot_extracts(
        lake, extracts, Period.of(spark).run_date, delivery_dates
    )
    build.build_star(lake, staging)
    return lake


def customer_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the customer extracts one at a time into the SCD Type 2 snapshot."""
    extracts = DeliveryReader(spark, folder).customer_extracts()
    lake = Lake.scratch(spark)
    batches = [[day] for day in collect_distinct_days(extracts, "delivery_date")]
    for delivery_dates in batches or [[]]:
        snapshot.snapshot_extracts(
            lake, extracts, Period.of(spark).run_date, delivery_dates
        )
    return snapshot.read_snapshot(lake)


def snapshot_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the new, changed, unchanged, stale and absent customers for each extract."""
    return snapshot.build_run_report(
        DeliveryReader(spark, folder).customer_extracts(), Period.of(spark).run_date
    )


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension, with one row and surrogate key per historical version."""
    versions = open_layers(spark, folder).customer_versions()
    return _write_and_read_back("dim_customer", star.customer_dimension(versions))


def dim_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Build the agent dimension with consecutive surrogate keys."""
    return _write_and_read_back(
        "dim_agent", star.agent_dimension(open_layers(spark, folder).silver(AGENTS))
    )


def dim_operator(spark: SparkSession, folder: str) -> DataFrame:
    """Build the operator dimension with consecutive surrogate keys."""
    return _write_and_read_back(
        "dim_operator", open_layers(spark, folder).dim_operator()
    )


def fact_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table, joining each transaction to the customer version valid at initiation."""
    return _write_and_read_back(build.FACT, open_layers(spark, folder).fact())


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the snapshot, the dimensions and the fact table in that order, and return row counts."""
    return build.summarize_tables(_build_gold_lake(spark, folder))


def gold_test_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema and return the results of its twenty data quality tests."""
    return build.run_tests(_build_gold_lake(spark, folder))


def fact_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load the fact table, apply later deliveries incrementally, and report row changes per day."""
    layers = open_layers(spark, folder)
    lake = Lake.scratch(spark)
    raw_df = layers.raw_for(TRANSACTIONS, *star.FACT_ATTRIBUTES)
    reference_data = layers.registry()
    dimensions = layers.dimensions()
    loaded_through = Period.of(spark).first_load_end
    refresh.load_fact(
        lake,
        raw_df.filter(col("delivery_date") <= loaded_through),
        reference_data,
        dimensions,
    )
    return refresh.refresh_fact(
        lake, raw_df, loaded_through, reference_data, dimensions
    )


def fact_grain_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report where the four dimension keys do not uniquely identify a fact row."""
    return audit.find_grain_conflicts(open_layers(spark, folder).fact())


def fact_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per day, why fact rows are missing a customer or operator key."""
    layers = open_layers(spark, folder)
    return audit.compute_key_coverage(
        layers.transactions(), layers.customer_versions(), layers.silver(OPERATORS)
    )


def shared_msisdn_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods when several customers shared an MSISDN, which fans out fact rows."""
    return audit.find_shared_msisdn_periods(
        open_layers(spark, folder).customer_versions()
    )


def dim_date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension and report dates with no transactions and missing transaction dates."""
    dim_date = _write_and_read_back(
        "dim_date", star.date_dimension(spark, *Period.of(spark).calendar)
    )
    return audit.compute_calendar_coverage(
        dim_date, open_layers(spark, folder).transactions()
    )


def unregistered_wallets(spark: SparkSession, folder: str) -> DataFrame:
    """List sender wallets with no matching customer record, so that they can be verified."""
    layers = open_layers(spark, folder)
    return audit.find_unregistered_senders(
        layers.transactions(), layers.customer_versions()
    )
