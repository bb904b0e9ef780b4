"""Profile raw phone numbers, amounts, agents and birth dates. Rows are not deduplicated."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, year

from walletlake.datasets import CUSTOMERS, TRANSACTIONS
from walletlake.functions.measures import percent
from walletlake.functions.msisdn import is_valid_msisdn, msisdn_format, normalize_msisdn
from walletlake.functions.parsing import as_date, as_time
from walletlake.operators.frames import explode_records, union_all
from walletlake.operators.joins import balanced_join
from walletlake.plans.profiling.columns import unpivot_columns
from walletlake.plans.silver.cleaning import parse_columns
from walletlake.plans.silver.validation import (
    EARLIEST_BIRTH_YEAR,
    with_daily_limit,
    with_orphan_flag,
)

SUSPICIOUS_BIRTH_DATE_CLASSES = ("UNREADABLE", "TOO_OLD", "FUTURE")


def _unpivot_phone_columns(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    return union_all(
        [
            unpivot_columns(transactions, TRANSACTIONS.phones),
            unpivot_columns(customers, CUSTOMERS.phones),
        ]
    )


def count_phone_formats(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Count each phone column's values by format, with the percentage of non-null values that are malformed."""
    format_class = col("format_class")

    def count_excluding(*classes: str) -> Column:
        included_count = when(format_class.isin(*classes), 0).otherwise(
            col("row_count")
        )
        return F.sum(included_count).over(Window.partitionBy("column_name"))

    return (
        _unpivot_phone_columns(transactions, customers)
        .groupBy("column_name", msisdn_format(col("value")).alias("format_class"))
        .agg(count("*").alias("row_count"))
        .withColumn(
            "anomaly_pct",
            percent(count_excluding("NULL", "E164_VALID"), count_excluding("NULL")),
        )
    )


def build_phone_normalization_map(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Map each raw phone number to its normalized form, and count the raw variants of that form."""
    variants = (
        _unpivot_phone_columns(transactions, customers)
        .filter(col("value").isNotNull())
        .groupBy(col("value").alias("raw_msisdn"))
        .agg(count("*").alias("occurrences"))
        .withColumn("msisdn", normalize_msisdn(col("raw_msisdn")))
    )
    multi_variant_msisdns = variants.groupBy("msisdn").count().filter(col("count") > 1)
    return balanced_join(variants, multi_variant_msisdns, ["msisdn"]).select(
        "raw_msisdn",
        "msisdn",
        is_valid_msisdn(col("msisdn")).alias("is_valid"),
        "occurrences",
        coalesce("count", lit(1)).alias("spellings"),
    )


def count_amount_anomalies(transactions: DataFrame, operators: DataFrame) -> DataFrame:
    """Count negative, over-limit and missing or unparseable amounts per operator code."""
    amount = col("amount")
    daily_limit = col("transaction_limit_daily")
    amounts = parse_columns(transactions.select("operator_code", amount), TRANSACTIONS)
    anomaly_count = col("negative_rows") + col("over_limit_rows")
    return (
        with_daily_limit(amounts, operators)
        .groupBy("operator_code", daily_limit.alias("daily_limit"))
        .agg(
            count("*").alias("row_count"),
            count_if(amount < 0).alias("negative_rows"),
            count_if(amount > daily_limit).alias("over_limit_rows"),
            count_if(amount.isNull()).alias("no_amount_rows"),
        )
        .withColumn("anomaly_pct", percent(anomaly_count, col("row_count")))
    )


def orphan_agents(transactions: DataFrame, agents: DataFrame) -> DataFrame:
    """List agent IDs referenced by transactions but missing from the agent file."""
    rows_with_agent = transactions.agg(count("agent_id")).scalar()
    return (
        with_orphan_flag(transactions.select("agent_id", "initiated_at"), agents)
        .filter("is_orphan")
        .withColumn("at", as_time(col("initiated_at")))
        .groupBy("agent_id")
        .agg(
            count("*").alias("row_count"),
            F.min("at").alias("first_seen"),
            F.max("at").alias("last_seen"),
        )
        .withColumn("pct_of_agent_rows", percent(col("row_count"), rows_with_agent))
        .select("agent_id", "row_count", "pct_of_agent_rows", "first_seen", "last_seen")
    )


def birth_class(run_date: date) -> Column:
    """Classify a raw birth date as MISSING, UNREADABLE, TOO_OLD, FUTURE or VALID."""
    parsed_date = as_date(col("birth_date"))
    return (
        when(col("birth_date").isNull(), "MISSING")
        .when(parsed_date.isNull(), "UNREADABLE")
        .when(year(parsed_date) < EARLIEST_BIRTH_YEAR, "TOO_OLD")
        .when(parsed_date > run_date, "FUTURE")
        .otherwise("VALID")
    )


def count_birth_date_classes(customers: DataFrame, run_date: date) -> DataFrame:
    """Count the customer rows in each of the five birth date classes."""
    classes = ("MISSING", *SUSPICIOUS_BIRTH_DATE_CLASSES, "VALID")
    counts = customers.select(birth_class(run_date).alias("kind")).agg(
        count("*").alias("rows"),
        *[count_if(col("kind") == name).alias(name) for name in classes],
    )
    return counts.select(
        explode_records(
            {
                "birth_class": name,
                "row_count": col(name),
                "pct": percent(col(name), col("rows")),
                "is_suspicious": name in SUSPICIOUS_BIRTH_DATE_CLASSES,
            }
            for name in classes
        )
    )


def lacks_coordinates() -> Column:
    """Check for a null latitude or longitude. Unparseable strings do not count as missing."""
    return col("latitude").isNull() | col("longitude").isNull()


def find_agents_without_coordinates(agents: DataFrame) -> DataFrame:
    """List agent rows with a null latitude or longitude, with their percentage of all agent rows."""
    missing_pct = agents.agg(
        percent(count_if(lacks_coordinates()), count("*"))
    ).scalar()
    return agents.filter(lacks_coordinates()).select(
        "agent_id",
        "agent_name",
        "city",
        "latitude",
        "longitude",
        missing_pct.alias("missing_pct"),
    )
