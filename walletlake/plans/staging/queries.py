"""Clean a folder's raw tables and stage them twice, to show that reloads overwrite rather than append."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from walletlake.plans.lake import Lake
from walletlake.plans.layers import open_layers
from walletlake.plans.periods import Period
from walletlake.plans.silver.build import build_silver
from walletlake.sources.jdbc import get_configured_database, in_process_database


def _build_silver_lake(spark: SparkSession, folder: str) -> Lake:
    lake = Lake.scratch(spark)
    build_silver(lake, open_layers(spark, folder).raw, Period.of(spark).run_date)
    return lake
