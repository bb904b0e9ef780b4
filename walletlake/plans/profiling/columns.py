"""Column-level profiles. Each scans the table once, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from walletlake.datasets import TRANSACTIONS
from walletlake.functions.parsing import as_number, as_time, is_integer
from walletlake.operators.frames import union_all
from walletlake.runtime import create_small_dataframe


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], *id_columns: Column
) -> DataFrame:
    """Unpivot string columns into rows of ``id_columns``, ``column_name`` and ``value``."""
    return df.unpivot(list(id_columns), list(columns), "column_name", "value")


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Aggregate by ``column_name``. A placeholder row per column keeps it in the result for empty input."""
    positions = create_small_dataframe(
        df.sparkSession,
        enumerate(columns, start=1),
        "column_position int, column_name string",
    )
    return (
        union_all([df, positions])
        .groupBy("column_name")
        .agg(F.max("column_position").alias("column_position"), *aggregations)
    )


def _infer_value_type(value: Column) -> Column:
    """Infer the type of a string value. Values that sort after the digits are text and skip parsing."""
    return (
        when(value.isNull(), "missing")
        .when(value >= ":", "text")
        .when(
            as_number(value).isNotNull(),
            when(is_integer(value), "integer").otherwise("fraction"),
        )
        .when(value.contains("-") & as_time(value).isNotNull(), "time")
        .when(is_integer(value), "huge integer")
        .otherwise("text")
    )


def infer_column_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's numeric and timestamp values, and infer a type that fits all non-null values."""
    value_type = col("reading")
    non_null_count = col("filled_values")
    inferred_type = (
        when(non_null_count == 0, "empty")
        .when(col("integers") == non_null_count, "integer")
        .when(col("number_values") == non_null_count, "number")
        .otherwise("text")
    )
    counts = aggregate_per_column(
        unpivot_columns(df, columns).withColumn(
            "reading", _infer_value_type(col("value"))
        ),
        columns,
        count(value_type).alias("row_count"),
        count_if(value_type != "missing").alias("filled_values"),
        count_if(value_type.isin("integer", "fraction")).alias("number_values"),
        count_if(value_type == "time").alias("time_values"),
        count_if(value_type.isin("integer", "huge integer")).alias("integers"),
    )
    return counts.withColumn("inferred_type", inferred_type).drop("integers")


def with_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the string ``columns`` whose non-null values are all numbers or all timestamps.

    Intended for exploratory analysis. Phone numbers parse as numeric, so exclude them from ``columns``.
    """
    casts = {}
    for profile in (
        infer_column_types(df, columns).filter("filled_values > 0").collect()
    ):
        if profile.filled_values in (profile.number_values, profile.time_values):
            parse = as_number if profile.number_values else as_time
            casts[profile.column_name] = parse(col(profile.column_name))
    return df.withColumns(casts)


def count_missing_values(df: DataFrame) -> DataFrame:
    """Rank columns by null count, keeping those with a null rate of at least 0.005%.

    Uses plain counts, so a source with aggregate pushdown can answer from its statistics alone.
    """
    counts = df.agg(
        count("*").alias("_rows"), *[count(name).alias(name) for name in df.columns]
    )
    # Use integer arithmetic so that floating-point error cannot break half-up rounding.
    basis_points = expr("(20000 * missing_rows + _rows) div (2 * nullif(_rows, 0))")
    rank = row_number().over(Window.orderBy(desc("missing_rows"), "column_name"))
    return (
        counts.unpivot("_rows", df.columns, "column_name", "filled")
        .withColumn("missing_rows", col("_rows") - col("filled"))
        .select(
            "column_name", "missing_rows", (basis_points / 100).alias("missing_pct")
        )
        .filter(col("missing_pct") > 0)
        .withColumn("missing_rank", rank)
    )


def count_unexpected_nulls(transactions: DataFrame) -> DataFrame:
    """Count each column's expected and unexpected nulls, based on transaction type and status."""

    def is_one_of(column: str, *values: str) -> Column:
        return coalesce(col(column).isin(*values), lit(False))

    nullable_when = {
        "receiver_msisdn": ~is_one_of("transaction_type", "TRANSFER"),
        "agent_id": ~is_one_of("transaction_type", "DEPOSIT", "WITHDRAWAL"),
        "completed_at": is_one_of("transaction_status", "PENDING", "FAILED"),
        "device_imei_hash": lit(True),
        "error_code": ~is_one_of("transaction_status", "FAILED"),
        "partner_merchant_id": lit(True),
    }

    def count_nulls(name: str) -> Column:
        is_nullable = nullable_when.get(name, lit(False))
        return struct(
            lit(name).alias("column_name"),
            count_if(isnull(name) & is_nullable).alias("legitimate_nulls"),
            count_if(isnull(name) & ~is_nullable).alias("abnormal_nulls"),
        )

    counts = transactions.agg(
        array(*map(count_nulls, TRANSACTIONS.columns)).alias("counts")
    )
    return counts.select(inline("counts"))
