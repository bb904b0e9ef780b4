"""Approximate column statistics in a single scan. Only sketches are shuffled, never raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    spark_partition_id,
)

from walletlake.functions.measures import distinct_sketch, total
from walletlake.plans.profiling.columns import unpivot_columns, aggregate_per_column
from walletlake.runtime import get_shuffle_partitions

# A frequent-items sketch of this size has an error below 0.04% of the row count.
_TRACKED_ITEMS = 10_000


def _group_by_partition_bucket(df: DataFrame, columns: Sequence[str]) -> GroupedData:
    """Group non-null values by column and partition bucket, so no single task merges every partial sketch."""
    bucket = spark_partition_id() % math.isqrt(get_shuffle_partitions(df.sparkSession))
    return (
        unpivot_columns(df, columns)
        .dropna()
        .withColumn("portion", bucket)
        .groupBy("column_name", "portion")
    )


def estimate_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count and approximate distinct count."""
    bucket_sketches = _group_by_partition_bucket(df, columns).agg(
        count("*").alias("filled"), distinct_sketch("value").alias("sketch")
    )
    estimate = least(hll_sketch_estimate(hll_union_agg("sketch")), total("filled"))
    aggregations = total("filled").alias("filled_values"), estimate.alias(
        "distinct_estimate"
    )
    return aggregate_per_column(bucket_sketches, columns, *aggregations).drop(
        "column_position"
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find every value that accounts for at least ``min_share`` of a column's non-null values.

    The threshold is set 10% below ``min_share`` to allow for the sketch's estimation error.
    """
    threshold = 0.9 * min_share
    partial_sketch = expr(f"approx_top_k_accumulate(value, {_TRACKED_ITEMS})")
    merged_sketch = expr(f"approx_top_k_combine(sketch, {_TRACKED_ITEMS})")
    top_k = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / threshold)})")
    return (
        _group_by_partition_bucket(df, columns)
        .agg(partial_sketch.alias("sketch"), count("*").alias("filled"))
        .groupBy("column_name")
        .agg(merged_sketch.alias("sketch"), F.sum("filled").alias("column_rows"))
        .select(
            "column_name",
            inline(top_k).alias("key_value", "estimated_rows"),
            "column_rows",
        )
        .filter(col("estimated_rows") >= threshold * col("column_rows"))
    )
