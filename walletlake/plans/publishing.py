"""Publish lake tables as persistent Spark catalog views, so sessions can query them without a path."""

from __future__ import annotations

import re
import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from walletlake.datasets import (
    AGENTS,
    CUSTOMERS,
    DATASETS,
    OPERATORS,
    TRANSACTIONS,
    Dataset,
)
from walletlake.plans.gold.build import STAR_TABLES, build_star
from walletlake.plans.gold.snapshot import read_snapshot, snapshot_extracts
from walletlake.plans.lake import Lake
from walletlake.plans.layers import Layers, open_layers
from walletlake.plans.periods import Period
from walletlake.plans.silver.build import build_silver, read_quarantine, read_silver
from walletlake.plans.silver.validation import QUARANTINE, SILVER
from walletlake.runtime import map_concurrently, create_small_dataframe
from walletlake.sources.catalog import create_schema, publish_view

PREFIX = "walletlake"

_LAYERS = (SILVER, QUARANTINE, "staging", "snapshots", "gold")
_KEYED_DATASETS = (TRANSACTIONS, CUSTOMERS, AGENTS, OPERATORS)


def publish(lake: Lake, prefix: str = PREFIX) -> list[tuple[str, str]]:
    """Publish existing lake tables as ``<prefix>_<layer>.<table>`` views and return the (layer, table) pairs."""
    if not re.fullmatch(r"[A-Za-z]\w*", prefix, re.ASCII):
        raise ValueError(f"{prefix!r} cannot begin the name of a schema.")
    views = {}
    for dataset in DATASETS:
        if (table := lake.cleaned(dataset)).exists():
            views[SILVER, dataset.name] = (
                table,
                read_silver(lake, dataset).schema,
                [SILVER],
            )
            if dataset in _KEYED_DATASETS:
                views["staging", f"stg_{dataset.name}"] = views[SILVER, dataset.name]
                views[QUARANTINE, dataset.name] = (
                    table,
                    read_quarantine(lake, dataset).schema,
                    [QUARANTINE],
                )
    if lake.snapshot().exists():
        views["snapshots", "customer_snapshot"] = (
            lake.snapshot(),
            read_snapshot(lake).schema,
        )
    for name in STAR_TABLES:
        if (table := lake.gold(name)).exists():
            views["gold", name] = table, table.read().schema
    for layer in _LAYERS:
        create_schema(f"{prefix}_{layer}", lake.root / "catalog" / prefix / layer)
    map_concurrently(
        lake.spark,
        lambda key: publish_view(f"{prefix}_{'.'.join(key)}", *views[key]),
        views,
    )
    return list(views)


def republish(lake: Lake) -> None:
    """Refresh the catalog views for every previously published prefix."""
    for folder in lake.root.find("catalog/*"):
        publish(lake, folder.removeprefix("catalog/"))


def _build_through(cutoff_date: date, layers: Layers, lake: Lake) -> None:
    period = Period.of(lake.spark)
    is_delivered = col("delivery_date") <= cutoff_date

    def read_raw(dataset: Dataset) -> DataFrame:
        return (
            layers.raw(dataset).filter(is_delivered)
            if dataset is TRANSACTIONS
            else layers.raw(dataset)
        )

    build_silver(lake, read_raw, period.run_date)
    snapshot_extracts(
        lake,
        layers.deliveries.customer_extracts().filter(is_delivered),
        period.run_date,
    )
    build_star(
        lake,
        {dataset: read_silver(lake, dataset) for dataset in _KEYED_DATASETS},
        period.calendar,
    )


def warehouse_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a scratch lake before and after loading the last month, and count view rows from a new session."""
    layers = open_layers(spark, folder)
    lake = Lake.scratch(spark)
    prefix = f"scratch_{uuid.uuid4().hex}"

    def publish_and_count(cutoff_date: date) -> dict[tuple[str, str], int]:
        _build_through(cutoff_date, layers, lake)
        views = publish(lake, prefix)
        session = spark.newSession()
        counts = map_concurrently(
            session,
            lambda key: session.table(f"{prefix}_{'.'.join(key)}").count(),
            views,
        )
        return dict(zip(views, counts))

    try:
        counts_before = publish_and_count(
            Period.of(spark).month_starts[-1] - timedelta(days=1)
        )
        rows = [
            (*key, counts_before[key], count_after)
            for key, count_after in publish_and_count(date.max).items()
        ]
    finally:
        for layer in _LAYERS:
            spark.sql(f"DROP SCHEMA IF EXISTS {prefix}_{layer} CASCADE")
    return create_small_dataframe(
        spark,
        rows,
        "layer string, table_name string, rows_before bigint, rows_after bigint",
    )
