"""Business reports on a folder of raw tables or on a lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletlake.datasets import AGENTS, CUSTOMERS, FX_RATES, OPERATORS
from walletlake.plans.layers import open_layers
from walletlake.plans.periods import Period
from walletlake.plans.reporting import (
    agents,
    currency,
    customers,
    history,
    numbering,
    settlement,
    traffic,
)


def daily_operator_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Report each operator's daily volume, fees, status counts and median duration."""
    return traffic.compute_daily_kpis(
        open_layers(spark, folder).transactions(through="completed_at")
    )


def failure_rate_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect operator outages by comparing each day's failure rate with the preceding week."""
    layers = open_layers(spark, folder)
    return traffic.detect_failure_spikes(
        layers.transactions(through="error_code"), layers.silver(OPERATORS)
    )


def volume_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate successful transactions by currency, country, type and channel, with subtotals."""
    return traffic.compute_volume_subtotals(
        open_layers(spark, folder).transactions(through="channel")
    )


def approx_active_wallets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each operator's daily and 30-day active wallets."""
    layers = open_layers(spark, folder)
    return traffic.estimate_active_wallets(
        layers.transactions(), layers.silver(OPERATORS)
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of amounts, to review limits and alert thresholds."""
    return traffic.estimate_amount_quantiles(open_layers(spark, folder).transactions())


def amounts_in_xof(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every clean transaction to XOF using the latest rate as of its date."""
    layers = open_layers(spark, folder)
    rates = currency.get_daily_rates(layers.raw(FX_RATES))
    return currency.convert_to_reporting_currency(layers.transactions(), rates)


def agent_monthly_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank agents within their operator and region each month, with a month-over-month comparison."""
    layers = open_layers(spark, folder)
    return agents.rank_agents_by_month(layers.transactions(), layers.silver(AGENTS))


def agent_cash_position(spark: SparkSession, folder: str) -> DataFrame:
    """Track each agent's daily cash in, cash out and running position, to plan liquidity."""
    return agents.compute_cash_positions(open_layers(spark, folder).transactions())


def customer_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each customer's sending and receiving activity, and flag dormant accounts."""
    layers = open_layers(spark, folder)
    return customers.summarize_customer_activity(
        layers.silver(CUSTOMERS), layers.transactions(), Period.of(spark).run_date
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Report the share of each registration cohort that is active in each reporting month."""
    layers = open_layers(spark, folder)
    return customers.retention(
        layers.silver(CUSTOMERS), layers.transactions(), Period.of(spark).month_starts
    )


def inactive_account_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers whose transactions succeeded while their account was suspended or closed."""
    layers = open_layers(spark, folder)
    return history.find_inactive_account_activity(
        layers.transactions(), layers.customer_versions()
    )


def kyc_level_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly volume by KYC level at transaction time and current KYC level."""
    layers = open_layers(spark, folder)
    return history.summarize_kyc_activity(
        layers.transactions(), layers.customer_versions(), *Period.of(spark).calendar
    )


def customer_attribute_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count customer transitions between KYC levels, statuses and regions."""
    versions = open_layers(spark, folder).customer_versions()
    return history.transitions(versions, ["kyc_level", "customer_status", "region"])


def month_end_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Report total customer wallet balances at each month end."""
    return history.compute_closing_balances(
        open_layers(spark, folder).customer_versions(), Period.of(spark).month_ends
    )


def merchant_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each merchant's payments and fees per day, as the basis for payouts."""
    return settlement.compute_daily_merchant_totals(
        open_layers(spark, folder).transactions(through="partner_merchant_id")
    )


def operator_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Report the daily net position between each pair of operators, from transfers between their wallets."""
    layers = open_layers(spark, folder)
    operators = layers.silver(OPERATORS)
    prefixes = numbering.get_operator_prefixes(
        layers.deliveries.number_prefixes(), operators
    )
    return settlement.compute_operator_net_positions(
        layers.transactions(), operators, prefixes
    )


def pending_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Report the amount and age of transactions that are still pending after all deliveries."""
    return settlement.summarize_pending_by_age(
        open_layers(spark, folder).transactions(), Period.of(spark).run_date
    )
