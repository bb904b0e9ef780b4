"""The star schema: four dimensions and the transaction fact table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    day,
    lit,
    month,
    quarter,
    rpad,
    weekday,
    year,
)

from walletlake.datasets import AGENTS, CUSTOMERS, OPERATORS
from walletlake.functions.times import utc_date
from walletlake.operators.joins import balanced_join, measured, point_in_time_join
from walletlake.operators.ordered import with_row_number
from walletlake.plans.lake import Lake
from walletlake.runtime import map_concurrently, ensure_materialized

FACT_KEYS = ("transaction_date", "customer_key", "agent_key", "operator_key")
FACT_ATTRIBUTES = (
    "transaction_id",
    "transaction_type",
    "channel",
    "amount",
    "fees",
    "currency",
    "transaction_status",
    "initiated_at",
    "completed_at",
)
FACT_INPUTS = (*FACT_ATTRIBUTES, "sender_msisdn", AGENTS.key, OPERATORS.key)

# Month and day names are right-padded with spaces to this width to match PostgreSQL's formatting.
_NAME_WIDTH = 9


def date_dimension(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one row per day from ``start_date`` through ``end_date``. Monday is day 1 of the week."""
    day_offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    full_date = col("full_date")
    return day_offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("full_date")
    ).select(
        full_date,
        year(full_date).alias("year"),
        quarter(full_date).alias("quarter"),
        month(full_date).alias("month"),
        rpad(date_format(full_date, "MMMM"), _NAME_WIDTH, " ").alias("month_name"),
        day(full_date).alias("day"),
        (weekday(full_date) + 1).alias("day_of_week"),
        rpad(date_format(full_date, "EEEE"), _NAME_WIDTH, " ").alias("day_name"),
        (weekday(full_date) >= 5).alias("is_weekend"),
    )


def agent_dimension(agents: DataFrame) -> DataFrame:
    """Assign surrogate keys to the current agents, ordered by agent ID."""
    return with_row_number(agents.select(*AGENTS.columns), [AGENTS.key], "agent_key")


def operator_dimension(operators: DataFrame) -> DataFrame:
    """Assign surrogate keys to the current operators, ordered by operator code."""
    return with_row_number(
        operators.select(*OPERATORS.columns), [OPERATORS.key], "operator_key"
    )


def customer_dimension(versions: DataFrame) -> DataFrame:
    """Assign deterministic surrogate keys to the versions, ordered by customer and ``valid_from``."""
    is_current = col("valid_to").isNull().alias("is_current")
    dimension_df = versions.select(
        *CUSTOMERS.columns, "valid_from", "valid_to", is_current
    )
    return with_row_number(dimension_df, [CUSTOMERS.key, "valid_from"], "customer_key")


@dataclass(frozen=True)
class Dimensions:
    """The dimension tables used to enrich transactions."""

    customers: DataFrame
    agents: DataFrame
    operators: DataFrame

    @classmethod
    def stored(cls, lake: Lake) -> Dimensions:
        """Read the dimensions from the lake's latest build."""
        return cls(
            *[
                lake.gold(name).read()
                for name in ("dim_customer", "dim_agent", "dim_operator")
            ]
        )


def with_sender_version(
    transactions: DataFrame,
    versions: DataFrame,
    *columns: str,
    how: str = "left",
    weigh: DataFrame | None = None,
) -> DataFrame:
    """Add customer ``columns`` with a point-in-time join on the sender's MSISDN at ``initiated_at``.

    An MSISDN shared by two customers at that time produces two rows.
    """
    sender_versions = versions.select(
        col("msisdn").alias("sender_msisdn"), "valid_from", "valid_to", *columns
    ).filter(col("sender_msisdn").isNotNull())
    joined_df = point_in_time_join(
        transactions, sender_versions, "sender_msisdn", "initiated_at", how, weigh=weigh
    )
    return joined_df.drop("valid_from", "valid_to")


def enrich(
    transactions: DataFrame,
    dimensions: Dimensions,
    customer: list[str],
    agent: list[str],
    operator: list[str],
    weigh: DataFrame | None = None,
) -> DataFrame:
    """Left join the requested columns of each dimension; they are null for unmatched rows.

    Transactions are materialized, once, only if a dimension is too large to broadcast, because that
    join first counts their keys to detect skew. To avoid this, pass a materialized DataFrame with the
    same key distribution as ``weigh``.
    """
    dimensions_by_key = {
        AGENTS.key: dimensions.agents.select(AGENTS.key, *agent),
        OPERATORS.key: dimensions.operators.select(OPERATORS.key, *operator),
    }
    lookups, broadcastable = zip(
        *map_concurrently(
            transactions.sparkSession, measured, dimensions_by_key.values()
        )
    )
    if weigh is None and not all(broadcastable):
        weigh = transactions = ensure_materialized(transactions)
    enriched_df = with_sender_version(
        transactions, dimensions.customers, *customer, weigh=weigh
    )
    for join_key, lookup_df in zip(dimensions_by_key, lookups):
        enriched_df = balanced_join(enriched_df, lookup_df, [join_key], weigh=weigh)
    return enriched_df


def transaction_fact(
    transactions: DataFrame, dimensions: Dimensions, weigh: DataFrame | None = None
) -> DataFrame:
    """Build fact rows with date, agent, operator and point-in-time customer keys."""
    input_df = transactions.select(*FACT_INPUTS)
    enriched_df = enrich(
        input_df, dimensions, ["customer_key"], ["agent_key"], ["operator_key"], weigh
    )
    fact_df = enriched_df.withColumn("transaction_date", utc_date("initiated_at"))
    return fact_df.select(*FACT_KEYS, *FACT_ATTRIBUTES)
