"""Profile the raw tables in a folder or the bronze layer of a lake."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from walletlake.datasets import (
    AGENTS,
    CUSTOMERS,
    DATASETS,
    OPERATORS,
    TRANSACTIONS,
    Dataset,
)
from walletlake.operators.assertions import (
    failing_values,
    not_null,
    relationship,
    unique,
)
from walletlake.operators.frames import union_with_label
from walletlake.plans.layers import open_layers
from walletlake.plans.periods import Period
from walletlake.plans.profiling import (
    columns,
    drift,
    duplicates,
    sketches,
    summary,
    values,
)

SOURCE_TESTS = (
    *[
        test(dataset.name, dataset.key)
        for dataset in DATASETS
        if dataset.key
        for test in (not_null, unique)
    ],
    relationship("transactions", "agent_id", to="agents", field="agent_id"),
    relationship("transactions", "sender_msisdn", to="customers", field="msisdn"),
    relationship(
        "transactions", "operator_code", to="operators", field="operator_code"
    ),
    relationship("agents", "operator_code", to="operators", field="operator_code"),
)
# Low-cardinality categorical columns of the transactions dataset.
CODE_COLUMNS = (
    "transaction_type",
    "currency",
    "operator_code",
    "country_code",
    "transaction_status",
    "channel",
    "error_code",
)


def _profile_datasets(
    spark: SparkSession,
    folder: str,
    profile_fn: Callable[[DataFrame, Dataset], DataFrame],
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    raw = open_layers(spark, folder).raw
    return union_with_label(
        "dataset",
        {dataset.name: profile_fn(raw(dataset), dataset) for dataset in datasets},
    )


def profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare ten anomaly metrics for the raw files with their expected baselines."""
    layers = open_layers(spark, folder)
    return summary.build_anomaly_report(
        layers.raw(TRANSACTIONS),
        layers.raw(CUSTOMERS),
        layers.registry(),
        Period.of(spark).run_date,
    )


def profile_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw dataset's row count and inferred column types."""
    return _profile_datasets(
        spark,
        folder,
        lambda raw, dataset: columns.infer_column_types(raw, dataset.columns),
    )


def profile_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the columns of each raw dataset by null rate."""
    return _profile_datasets(
        spark, folder, lambda raw, _: columns.count_missing_values(raw)
    )


def profile_unexpected_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Count expected and unexpected nulls in raw transactions."""
    return columns.count_unexpected_nulls(open_layers(spark, folder).raw(TRANSACTIONS))


def profile_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize duplicate business keys, distinguishing exact duplicates from conflicts."""
    datasets = (TRANSACTIONS, CUSTOMERS, AGENTS)
    return _profile_datasets(spark, folder, duplicates.duplicate_summary, datasets)


def duplicate_transaction_rows(spark: SparkSession, folder: str) -> DataFrame:
    """List every raw transaction row whose ID occurs more than once."""
    return duplicates.find_duplicate_rows(
        open_layers(spark, folder).raw(TRANSACTIONS), TRANSACTIONS
    )


def duplicate_conflict_columns(spark: SparkSession, folder: str) -> DataFrame:
    """List the columns that differ between conflicting versions of each transaction."""
    return duplicates.find_conflicting_columns(
        open_layers(spark, folder).raw(TRANSACTIONS), TRANSACTIONS
    )


def profile_msisdn_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw phone numbers by format and compute each column's anomaly rate."""
    raw = open_layers(spark, folder).raw
    return values.count_phone_formats(raw(TRANSACTIONS), raw(CUSTOMERS))


def msisdn_normalization_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw phone number to its normalized form and flag whether the result is valid."""
    raw = open_layers(spark, folder).raw
    return values.build_phone_normalization_map(raw(TRANSACTIONS), raw(CUSTOMERS))


def profile_amount_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Count negative and over-limit raw amounts per operator."""
    layers = open_layers(spark, folder)
    return values.count_amount_anomalies(
        layers.raw(TRANSACTIONS), layers.silver(OPERATORS)
    )


def profile_orphan_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Find agent IDs referenced by raw transactions but missing from the agent file."""
    raw = open_layers(spark, folder).raw
    return values.orphan_agents(raw(TRANSACTIONS), raw(AGENTS))


def profile_birth_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, unparseable, implausibly old and future birth dates."""
    return values.count_birth_date_classes(
        open_layers(spark, folder).raw(CUSTOMERS), Period.of(spark).run_date
    )


def agents_missing_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """List raw agent records with a null latitude or longitude."""
    return values.find_agents_without_coordinates(
        open_layers(spark, folder).raw(AGENTS)
    )


def anomaly_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to ten deterministic examples of each anomaly type in the raw data."""
    raw = open_layers(spark, folder).raw
    return summary.select_anomaly_examples(
        raw(TRANSACTIONS), raw(CUSTOMERS), raw(AGENTS), Period.of(spark).run_date
    )


def source_test_failures(spark: SparkSession, folder: str) -> DataFrame:
    """List the raw values that fail the not-null, uniqueness and relationship tests."""
    raw = open_layers(spark, folder).raw
    failures = failing_values(
        {dataset.name: raw(dataset) for dataset in DATASETS if dataset.key},
        SOURCE_TESTS,
    )
    return failures.withColumnRenamed("table_name", "dataset")


def delivery_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each day's transaction delivery against the expected anomaly rates."""
    layers = open_layers(spark, folder)
    return summary.evaluate_quality_gate(layers.raw(TRANSACTIONS), layers.registry())


def delivery_value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure week-over-week drift in categorical columns to detect upstream feed changes."""
    return drift.compute_weekly_drift(
        open_layers(spark, folder).raw(TRANSACTIONS), CODE_COLUMNS
    )


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of every raw column to distinguish keys from categorical columns."""
    return _profile_datasets(
        spark,
        folder,
        lambda raw, dataset: sketches.estimate_cardinalities(raw, dataset.columns),
    )


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters among the senders, agents, merchants and devices in the raw feed."""
    key_columns = [
        "sender_msisdn",
        "agent_id",
        "partner_merchant_id",
        "device_imei_hash",
    ]
    return sketches.find_heavy_hitters(
        open_layers(spark, folder).raw(TRANSACTIONS), key_columns
    )
