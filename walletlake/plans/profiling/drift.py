"""Measure distribution drift in a feed, which row-level validation cannot detect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, struct, trunc

from walletlake.operators.frames import explode_records
from walletlake.operators.joins import balanced_join
from walletlake.plans.profiling.columns import unpivot_columns
from walletlake.runtime import materialize

_WEEK_KEYS = ["column_name", "week_start"]


def compute_weekly_drift(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare each column's value distribution between consecutive weeks that both have deliveries.

    ``distance`` is the total variation distance (0 to 1): the share of rows that would have to change for
    the distributions to match. ``moved_most`` is the value whose share changed most, with ties broken by
    the smallest value. Null counts as a distinct value.
    """
    week, count = col("week"), col("count")
    current_and_previous_counts = explode_records(
        [
            {"week_start": week, "now": count, "before": 0},
            {"week_start": date_add(week, 7), "now": 0, "before": count},
        ]
    )
    counts = materialize(
        unpivot_columns(raw, columns, trunc("delivery_date", "week").alias("week"))
        .groupBy("column_name", "value", week)
        .count()
        .select("column_name", "value", current_and_previous_counts)
        .groupBy(*_WEEK_KEYS, "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    totals = counts.groupBy(_WEEK_KEYS).agg(
        F.sum("now").alias("row_count"), F.sum("before").alias("rows_before")
    )
    share_change = F.abs(
        col("now") / col("row_count") - col("before") / col("rows_before")
    )
    return (
        balanced_join(
            counts,
            totals.filter("row_count > 0 AND rows_before > 0"),
            _WEEK_KEYS,
            "inner",
        )
        .groupBy(*_WEEK_KEYS, "row_count")
        .agg(
            (F.sum(share_change) / 2).alias("distance"),
            F.min(struct(-share_change, "value"))["value"].alias("moved_most"),
            count_if(col("before") == 0).alias("new_values"),
            count_if(col("now") == 0).alias("vanished_values"),
        )
    )
