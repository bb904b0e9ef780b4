"""Fraud and compliance checks on a folder of raw tables or on a lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletlake.datasets import AGENTS, CUSTOMERS, OPERATORS, TRANSACTIONS
from walletlake.plans.fraud import (
    anomalies,
    circles,
    devices,
    flows,
    limits,
    mirrors,
    networks,
    travel,
    velocity,
)
from walletlake.plans.lake import Lake
from walletlake.plans.layers import open_layers
from walletlake.plans.silver.cleaning import parse_columns


def _read_parsed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return parse_columns(open_layers(spark, folder).raw(TRANSACTIONS), TRANSACTIONS)


def mirror_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of raw transfers with equal amounts and opposite directions within one minute."""
    return mirrors.mirror_pairs(_read_parsed_transactions(spark, folder))


def sender_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sender's peak ten-minute row count in the raw data, and flag counts of 25 or more."""
    return velocity.compute_peak_velocity(_read_parsed_transactions(spark, folder))


def velocity_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each sender's overlapping bursts into episodes for investigation."""
    return velocity.summarize_episodes(open_layers(spark, folder).transactions())


def fact_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold table of transactions that were rejected, mirrored or part of a burst."""
    layers = open_layers(spark, folder)
    cleaned = layers.cleaned(TRANSACTIONS, "initiated_at")
    return anomalies.build_anomaly_fact(
        Lake.scratch(spark), cleaned, layers.dim_operator()
    )


def daily_limit_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Find senders whose transactions are individually within the daily limit but exceed it in total."""
    layers = open_layers(spark, folder)
    return limits.find_daily_limit_breaches(
        layers.transactions(), layers.silver(OPERATORS)
    )


def monthly_limit_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the transaction that first takes a sender over the operator's monthly limit."""
    layers = open_layers(spark, folder)
    return limits.find_monthly_limit_crossings(
        layers.transactions(), layers.silver(OPERATORS)
    )


def circular_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Find transfer cycles that return funds to the sender through two other wallets within an hour."""
    return circles.find_transfer_cycles(open_layers(spark, folder).transactions())


def shared_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Find devices used by multiple sender wallets and count the switches between senders."""
    return devices.find_shared_devices(
        open_layers(spark, folder).transactions(through="device_imei_hash")
    )


def linked_wallet_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group wallets linked by mirror transfers or shared devices into candidate fraud rings."""
    return networks.find_wallet_groups(
        open_layers(spark, folder).transactions(through="device_imei_hash")
    )


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer IDs that likely belong to the same person."""
    return networks.find_identity_groups(open_layers(spark, folder).silver(CUSTOMERS))


def transfer_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Score wallets by PageRank over the transfer graph to identify collection accounts."""
    return networks.compute_wallet_pagerank(open_layers(spark, folder).transactions())


def impossible_travel(spark: SparkSession, folder: str) -> DataFrame:
    """Detect impossible travel between agent locations, a sign of a cloned or shared SIM."""
    layers = open_layers(spark, folder)
    return travel.find_impossible_trips(layers.transactions(), layers.silver(AGENTS))


def double_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Find payments that succeeded again under a new ID within two minutes and may need a refund."""
    return flows.find_double_submissions(
        open_layers(spark, folder).transactions(through="partner_merchant_id")
    )


def pass_through_wallets(spark: SparkSession, folder: str) -> DataFrame:
    """Find wallets whose same-day outflow roughly equals their incoming transfers."""
    return flows.find_pass_through_days(open_layers(spark, folder).transactions())
