"""Expose a lake's stored tables as SQL views."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from walletlake.datasets import DATASETS
from walletlake.plans.bronze.zone import BronzeZone
from walletlake.plans.gold.snapshot import read_snapshot
from walletlake.plans.lake import Lake
from walletlake.plans.silver.build import read_quarantine, read_silver


def read_lake_tables(lake: Lake) -> dict[str, DataFrame]:
    """Return every table in the lake, keyed by its SQL view name."""
    bronze = BronzeZone(lake.bronze)
    views = {"ingestion_log": bronze.outcomes()}
    for name in bronze.datasets():
        views[re.sub(r"\W", "_", f"bronze_{name}", flags=re.ASCII)] = bronze.read_wide(
            name
        )
    for dataset in DATASETS:
        if lake.cleaned(dataset).exists():
            views[f"silver_{dataset.name}"] = read_silver(lake, dataset)
            views[f"quarantine_{dataset.name}"] = read_quarantine(lake, dataset)
    if lake.snapshot().exists():
        views["customer_snapshot"] = read_snapshot(lake)
    for path, table in lake.tables().items():
        zone, *name_parts = path.split("/")
        if zone in ("staging", "gold", "reports", "streams"):
            views["_".join(name_parts)] = table.read()
    return views


def register_views(lake: Lake) -> None:
    """Register the current tables as temporary views. They do not reflect later changes to the lake."""
    for name, df in read_lake_tables(lake).items():
        df.createOrReplaceTempView(name)
