"""Deduplicate records, keeping the latest version of each.

Rows are ranked by ``recency_columns`` descending, then by the remaining columns ascending from left to
right, with nulls last. This is a total order, so the result never depends on input row order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    count,
    desc_nulls_last,
    struct,
)

from walletlake.operators.sieve import split_by_bloom_filter


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split materialized rows into those whose key may be duplicated and those whose key is definitely unique.

    Only the keys are shuffled. Key comparison is null-safe.
    """
    duplicate_keys = (
        df.groupBy(*keys).agg(count("*").alias("_rows")).filter("_rows > 1")
    )
    return split_by_bloom_filter(df, duplicate_keys, struct(*keys))


def keep_latest(
    df: DataFrame, keys: Sequence[str], recency_columns: Sequence[str]
) -> DataFrame:
    """Keep the latest row for each key.

    Spark also applies the ``row_number`` limit before the shuffle, so each task shuffles one row per key
    regardless of the number of duplicates.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *recency_columns)]
    sort_keys = [
        *map(desc_nulls_last, recency_columns),
        *map(asc_nulls_last, tiebreakers),
    ]
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_keys))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def keep_latest_with_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    recency_columns: Sequence[str],
    **aggregations: Callable[[str], Column],
) -> DataFrame:
    """Keep the latest row for each non-null key, with some columns aggregated over all rows of that key.

    ``aggregations`` maps those columns to functions that leave a single value unchanged, such as ``sum``.
    They run in a second pass over just those columns, co-partitioned with the deduplicated rows, so no
    wide row is shuffled twice.
    """
    aggregated_df = (
        df.groupBy(*keys)
        .agg(
            count("*").alias("_rows"),
            *[
                agg_func(name).alias(f"_all_{name}")
                for name, agg_func in aggregations.items()
            ],
        )
        .filter("_rows > 1")
    )
    return (
        keep_latest(df, keys, recency_columns)
        .join(aggregated_df.hint("merge"), list(keys), "left")
        .withColumns({name: coalesce(f"_all_{name}", name) for name in aggregations})
        .select(df.columns)
    )
