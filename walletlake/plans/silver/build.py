"""Rebuild the silver and quarantine folders from all deliveries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull

from walletlake.datasets import (
    AGENTS,
    CUSTOMERS,
    DATASETS,
    OPERATORS,
    TRANSACTIONS,
    Dataset,
)
from walletlake.functions.measures import total
from walletlake.operators.frames import union_with_label
from walletlake.plans.lake import Lake
from walletlake.plans.silver.cleaning import deduplicate_records, drop_null_keys
from walletlake.plans.silver.tallies import TALLY, apply_tallies
from walletlake.plans.silver.validation import (
    QUARANTINE,
    REASONS_COLUMN,
    SILVER,
    ReferenceData,
    customer_rules,
    key_rules,
    with_verdict,
)
from walletlake.runtime import map_concurrently, scratch_scope, unsorted_writes

RawReader = Callable[[Dataset], DataFrame]


def clean(read_raw: RawReader, dataset: Dataset, run_date: date) -> DataFrame:
    """Return a dataset's latest records and null-key rows, with lineage and validation results."""
    raw = read_raw(dataset)
    deduplicated = deduplicate_records(raw, dataset)
    if dataset is TRANSACTIONS:
        return ReferenceData.from_raw(read_raw(AGENTS), read_raw(OPERATORS)).judge(
            deduplicated, raw
        )
    return with_verdict(
        deduplicated,
        customer_rules(run_date) if dataset is CUSTOMERS else key_rules(dataset),
    )


def build_silver(
    lake: Lake,
    read_raw: RawReader,
    run_date: date,
    datasets: Sequence[Dataset] = DATASETS,
    loads: Sequence[str] = (),
) -> None:
    """Overwrite the datasets' silver and quarantine folders.

    ``loads`` lists the incremental loads already included in the raw data, so that a later merge skips them.
    """

    def rebuild(dataset: Dataset) -> None:
        lake.cleaned(dataset).replace(clean(read_raw, dataset, run_date), *loads)

    with scratch_scope(lake.spark), unsorted_writes(
        lake.spark, len([SILVER, QUARANTINE])
    ):
        map_concurrently(lake.spark, rebuild, datasets)


def quarantine_columns(dataset: Dataset) -> list[str]:
    """Return the quarantine output columns: record fields, any applicable limit and rejection reasons."""
    limit_cols = ["transaction_limit_daily"] if dataset is TRANSACTIONS else []
    return [*dataset.columns, *limit_cols, REASONS_COLUMN]


def read_cleaned(lake: Lake, dataset: Dataset) -> DataFrame:
    """Read silver and quarantine together, with delivery date, lineage, ``rows_seen`` and validation results."""
    table = lake.cleaned(dataset)
    records = table.read([SILVER, QUARANTINE])
    if not table.parts([TALLY]):
        return records
    keyed_records = apply_tallies(drop_null_keys(records, dataset), table.read([TALLY]))
    return keyed_records.unionByName(records.filter(isnull(dataset.key)))


def read_silver(lake: Lake, dataset: Dataset) -> DataFrame:
    """Read a dataset's valid records, without lineage."""
    return lake.cleaned(dataset).read([SILVER]).select(*dataset.columns)


def read_quarantine(lake: Lake, dataset: Dataset) -> DataFrame:
    """Read a dataset's rejected records and their reasons, without lineage."""
    return lake.cleaned(dataset).read([QUARANTINE]).select(quarantine_columns(dataset))


def reconcile_row_counts(lake: Lake, read_raw: RawReader) -> DataFrame:
    """Return input, silver, quarantine and superseded row counts per dataset, each computed independently."""

    def count_rows(dataset: Dataset) -> DataFrame:
        outcome_counts = read_cleaned(lake, dataset).agg(
            count_if(col("layer") == SILVER).alias("silver_rows"),
            count_if(col("layer") == QUARANTINE).alias("quarantine_rows"),
            total(col("rows_seen") - 1).alias("superseded_rows"),
        )
        return outcome_counts.select(
            read_raw(dataset).agg(count("*")).scalar().alias("input_rows"), "*"
        )

    return union_with_label(
        "dataset", {dataset.name: count_rows(dataset) for dataset in DATASETS}
    )
