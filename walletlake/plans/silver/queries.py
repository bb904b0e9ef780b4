"""Silver queries over a folder's raw tables. Jobs that persist their output write to a scratch lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletlake.datasets import (
    AGENTS,
    CUSTOMERS,
    DATASETS,
    FX_RATES,
    OPERATORS,
    TRANSACTIONS,
    Dataset,
)
from walletlake.operators.frames import union_with_label
from walletlake.plans.lake import Lake
from walletlake.plans.layers import open_layers
from walletlake.plans.periods import Period
from walletlake.plans.silver import audit, incremental
from walletlake.plans.silver.build import (
    build_silver,
    read_cleaned,
    read_quarantine,
    read_silver,
    reconcile_row_counts,
)
from walletlake.plans.silver.cleaning import drop_null_keys


def _build_silver_lake(spark: SparkSession, folder: str, *datasets: Dataset) -> Lake:
    lake = Lake.scratch(spark)
    build_silver(
        lake, open_layers(spark, folder).raw, Period.of(spark).run_date, datasets
    )
    return lake


def silver_run(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and store all five datasets, and reconcile row counts against the raw tables."""
    return reconcile_row_counts(
        _build_silver_lake(spark, folder, *DATASETS), open_layers(spark, folder).raw
    )


def silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each transaction, typed and normalised, if it passes validation."""
    return read_silver(_build_silver_lake(spark, folder, TRANSACTIONS), TRANSACTIONS)


def quarantine_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every rejected transaction with all its rejection reasons and the daily limit applied."""
    return read_quarantine(
        _build_silver_lake(spark, folder, TRANSACTIONS), TRANSACTIONS
    )


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each customer if its birth date is valid."""
    return read_silver(_build_silver_lake(spark, folder, CUSTOMERS), CUSTOMERS)


def quarantine_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return every rejected customer record with its rejection reasons."""
    return read_quarantine(_build_silver_lake(spark, folder, CUSTOMERS), CUSTOMERS)


def silver_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each agent, with or without coordinates."""
    return read_silver(_build_silver_lake(spark, folder, AGENTS), AGENTS)


def silver_operators(spark: SparkSession, folder: str) -> DataFrame:
    """Return each operator's last delivered record, so that redeliveries do not create duplicates."""
    return read_silver(_build_silver_lake(spark, folder, OPERATORS), OPERATORS)


def silver_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed exchange rates with redelivered duplicates removed."""
    return read_silver(_build_silver_lake(spark, folder, FX_RATES), FX_RATES)


def silver_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the deliveries month by month, and return each transaction's final layer and state."""
    layers = open_layers(spark, folder)
    lake = Lake.scratch(spark)
    incremental.merge_by_month(lake, layers.raw(TRANSACTIONS), layers.registry())
    return drop_null_keys(read_cleaned(lake, TRANSACTIONS), TRANSACTIONS).select(
        "transaction_id",
        "layer",
        "initiated_at",
        "amount",
        "transaction_status",
        "delivery_date",
        "rows_seen",
    )


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Release the transactions that were quarantined only because of a late-arriving agent record."""
    layers = open_layers(spark, folder)
    lake = Lake.scratch(spark)
    reference_data = layers.registry()
    incremental.store_validated_as_of_delivery(
        lake, layers.raw(TRANSACTIONS), reference_data
    )
    return incremental.replay_quarantine(lake, reference_data)


def silver_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivery's inserts, updates and deletes, for consumers of the silver transactions."""
    layers = open_layers(spark, folder)
    return audit.build_change_feed(layers.raw(TRANSACTIONS), layers.registry())


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile raw and cleaned row counts and amounts by delivery and currency."""
    layers = open_layers(spark, folder)
    return audit.reconcile(
        layers.raw(TRANSACTIONS), layers.cleaned(TRANSACTIONS, "currency")
    )


def rejection_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise rejections by rule and country, including the rows that fail only that rule."""
    layers = open_layers(spark, folder)
    return audit.summarize_rejection_reasons(
        {
            dataset.name: layers.quarantine(dataset, "country_code")
            for dataset in (TRANSACTIONS, CUSTOMERS)
        }
    )


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Measure transaction arrival lag per operator, to size the lookback window for reprocessing."""
    layers = open_layers(spark, folder)
    return audit.compute_arrival_lags(
        layers.raw_for(TRANSACTIONS, "operator_code"), layers.registry()
    )


def silver_parse_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number, date and time formats that fail to parse, which no validation rule flags."""
    read_raw = open_layers(spark, folder).raw
    return union_with_label(
        "dataset",
        {ds.name: audit.count_parse_failures(read_raw(ds), ds) for ds in DATASETS},
    )


def limit_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transactions that pass or fail the daily limit check only because the limit changed later."""
    layers = open_layers(spark, folder)
    return audit.find_limit_verdict_changes(
        layers.cleaned(TRANSACTIONS, "initiated_at"), layers.raw(OPERATORS)
    )
