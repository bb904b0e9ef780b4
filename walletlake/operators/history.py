"""Type 2 slowly changing dimensions (SCD2).

A *snapshot* is a record as seen by one run, with that run's timestamp in ``valid_from``. A key has
at most one snapshot per run, so window partitions never hold more rows than there were runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, lag, lead, struct

from walletlake.operators.frames import explode_records


def mark_changes(
    snapshots: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Add ``is_first`` and ``opens_version``, which flags new or changed tracked values (null-safe)."""
    values = struct(*tracked_columns)
    previous = lag(values).over(Window.partitionBy(key).orderBy("valid_from"))
    return snapshots.withColumns(
        {"is_first": previous.isNull(), "opens_version": ~values.eqNullSafe(previous)}
    )


def to_versions(
    snapshots: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Keep the snapshots that start a version and add ``valid_to``: the next version's start, or null.

    To extend an existing history, pass its open versions together with the new snapshots. A key that
    is missing from later runs stays open.
    """
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(key).orderBy("valid_from")
    )
    changes = mark_changes(snapshots, key, tracked_columns).filter("opens_version")
    return changes.select(*snapshots.columns, next_valid_from.alias("valid_to"))


def with_current_value(
    versions: DataFrame, key: str, column: str, output_column: str
) -> DataFrame:
    """Add ``output_column`` with the value of ``column`` from each key's latest version."""
    newest_first = Window.partitionBy(key).orderBy(desc("valid_from"))
    return versions.withColumn(output_column, first(column).over(newest_first))


def count_holders_by_period(versions: DataFrame, column: str) -> DataFrame:
    """Count the active versions of each non-null value, with one row per period of constant count.

    Returns the value, ``valid_from``, ``valid_to`` and ``holders``, from the value's first occurrence on.
    """
    deltas = explode_records(
        [{"at": col("valid_from"), "step": 1}, {"at": col("valid_to"), "step": -1}]
    )
    window = Window.partitionBy(column).orderBy("at")
    return (
        versions.select(column, deltas)
        .dropna()
        .groupBy(column, "at")
        .agg(F.sum("step").alias("step"))
        .filter(col("step") != 0)
        .select(
            column,
            col("at").alias("valid_from"),
            lead("at").over(window).alias("valid_to"),
            F.sum("step").over(window).alias("holders"),
        )
    )
