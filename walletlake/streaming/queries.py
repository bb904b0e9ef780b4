"""Backfill each streaming job from source tables into a temporary lake and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from walletlake.datasets import TRANSACTIONS
from walletlake.operators.frames import collect_distinct_days
from walletlake.plans.bronze.reports import summarize_batches
from walletlake.plans.bronze.zone import BronzeZone
from walletlake.plans.gold.snapshot import TRACKED_COLUMNS, read_snapshot
from walletlake.plans.lake import Lake
from walletlake.plans.layers import open_layers
from walletlake.plans.periods import Period
from walletlake.plans.silver.build import read_silver
from walletlake.runtime import materialize
from walletlake.sources.deliveries import DeliveryReader
from walletlake.streaming.alerts import MirrorAlerts, VelocityAlerts
from walletlake.streaming.jobs import backfill
from walletlake.streaming.volume import HourlyVolume
from walletlake.streaming.warehouse import (
    BronzeIngest,
    CustomerHistory,
    FactEnrichment,
    SilverUpsert,
)


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landing CSV file exactly once and return a summary per batch."""
    lake = Lake.scratch(spark)
    backfill(BronzeIngest(lake), DeliveryReader(spark, data_dir).landing_files())
    return summarize_batches(BronzeZone(lake.bronze))


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of new, duplicate and corrected transactions into silver."""
    layers = open_layers(spark, data_dir)
    lake = Lake.scratch(spark)
    backfill(SilverUpsert(lake, layers.registry()), layers.raw(TRANSACTIONS))
    return read_silver(lake, TRANSACTIONS)


def stream_customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the SCD Type 2 customer history as extracts arrive."""
    lake = Lake.scratch(spark)
    backfill(
        CustomerHistory(lake, Period.of(spark).run_date),
        DeliveryReader(spark, data_dir).customer_extracts(),
    )
    return read_snapshot(lake).select(
        "customer_id", "msisdn", *TRACKED_COLUMNS, "valid_from", "valid_to"
    )


def stream_fact_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to silver one month at a time and enrich the new rows with point-in-time attributes."""
    layers = open_layers(spark, data_dir)
    lake = Lake.scratch(spark)
    job = FactEnrichment(lake, layers.dimensions())
    silver_table = lake.cleaned(TRANSACTIONS)
    cleaned_df = materialize(layers.cleaned(TRANSACTIONS))
    delivery_month = trunc("delivery_date", "month")
    for month_start in collect_distinct_days(cleaned_df, delivery_month) or [None]:
        silver_table.append(cleaned_df.filter(delivery_month == month_start))
        job.start(silver_table.folder).awaitTermination()
    return job.enriched.read()


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a sender in the stream reaches 25 transactions in ten minutes."""
    job = VelocityAlerts(Lake.scratch(spark))
    backfill(job, open_layers(spark, data_dir).raw(TRANSACTIONS))
    return job.result()


def stream_mirror_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each mirror transfer in the stream as soon as both legs have arrived."""
    job = MirrorAlerts(Lake.scratch(spark))
    backfill(job, open_layers(spark, data_dir).raw(TRANSACTIONS))
    return job.result()


def stream_hourly_operator_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate hourly volume and failures per operator, ignoring duplicate records."""
    job = HourlyVolume(Lake.scratch(spark))
    backfill(job, open_layers(spark, data_dir).raw(TRANSACTIONS))
    return job.totals.read()
