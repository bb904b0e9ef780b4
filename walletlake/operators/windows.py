"""Sliding time-window totals that scale to any number of rows per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode_outer, lit, unix_micros

from walletlake.functions.times import (
    to_micros,
    add_duration,
    time_bucket,
    time_buckets,
)

# A time bucket spans this many windows, so about one timestamp in six is replicated to a second bucket.
_WINDOWS_PER_BLOCK = 6


def sliding_totals(
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    counts: Mapping[str, Column],
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
) -> DataFrame:
    """Return one row per key and timestamp, with each count at that timestamp and over its window.

    ``counts`` maps names to count aggregates. ``<name>_in_window`` covers ``time - before`` to
    ``time + after``, inclusive. It is 0 for a null timestamp.

    Events are pre-aggregated by timestamp and each key is partitioned into time buckets, so a window
    partition holds at most one row per distinct timestamp in a bucket. The window total is the
    difference of two running sums, because Spark recomputes a sliding frame for every row.
    """
    bucket_width = _WINDOWS_PER_BLOCK * (before + after)
    buckets = time_buckets(
        add_duration(time, -after), add_duration(time, before), bucket_width
    )
    bucket_window = Window.partitionBy(*keys, "_block").orderBy("_micros")
    through_end = bucket_window.rangeBetween(
        Window.unboundedPreceding, to_micros(after)
    )
    before_start = bucket_window.rangeBetween(
        Window.unboundedPreceding, -to_micros(before) - 1
    )
    window_totals = {
        f"{name}_in_window": F.sum(name).over(through_end)
        - coalesce(F.sum(name).over(before_start), lit(0))
        for name in counts
    }
    return (
        events.groupBy(*keys, time)
        .agg(*[count.alias(name) for name, count in counts.items()])
        .select(
            "*",
            unix_micros(time).alias("_micros"),
            explode_outer(buckets).alias("_block"),
        )
        .withColumns(window_totals)
        .filter(col("_block").eqNullSafe(time_bucket(time, bucket_width)))
        .drop("_block", "_micros")
    )
