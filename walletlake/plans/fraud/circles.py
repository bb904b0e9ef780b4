"""Detect circular transfers, where funds return to the sender through two other wallets."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, unix_micros, when

from walletlake.functions.times import (
    to_micros,
    add_duration,
    time_bucket,
    time_buckets,
)
from walletlake.operators.frames import union_all
from walletlake.operators.graphs import find_directed_triangles
from walletlake.operators.joins import balanced_join
from walletlake.plans.fraud.mirrors import select_transfer_legs
from walletlake.runtime import materialize, ensure_materialized

CYCLE_WINDOW = timedelta(hours=1)

_SCOPE = ["amount", "frame"]
_WALLETS = ["wallet_a", "wallet_b", "wallet_c"]


def find_transfer_cycles(
    transactions: DataFrame, window: timedelta = CYCLE_WINDOW
) -> DataFrame:
    """Find cycles of three equal-amount transfers: a to b, then b to c, then c to a.

    Directed triangles are first found in the wallet graph, per amount and time bucket in which a cycle
    can start. Only the few legs that complete a cycle within ``window`` are then self-joined.
    """
    legs = select_transfer_legs(transactions).toDF(
        "id", "source", "target", "amount", "at"
    )
    start_buckets = explode(time_buckets(add_duration("at", -window), "at", window))
    legs = ensure_materialized(legs.filter(col("source") != col("target"))).withColumn(
        "frame", start_buckets
    )
    edge_keys = [*_SCOPE, "source", "target"]
    triangles = find_directed_triangles(legs.select(edge_keys).distinct(), _SCOPE)
    triangle_legs = materialize(balanced_join(legs, triangles, edge_keys, "inner"))

    legs_by_position = [
        triangle_legs.select(*edge_keys, "third", "id", "at", lit(position)).toDF(
            *_SCOPE, *_WALLETS[position:], *_WALLETS[:position], "id", "at", "turn"
        )
        for position in range(3)
    ]
    legs_by_position[0] = legs_by_position[0].filter(
        col("frame") == time_bucket("at", window)
    )
    cycle_legs = materialize(_filter_cycle_legs(union_all(legs_by_position), window))

    def select_legs(position: int, id_column: str, time_column: str) -> DataFrame:
        position_legs = cycle_legs.filter(col("turn") == position).drop("turn")
        return position_legs.withColumnsRenamed({"id": id_column, "at": time_column})

    cycles = select_legs(0, "first_id", "started_at")
    remaining_hops = [
        (1, "second_id", "started_at", "passed_at"),
        (2, "third_id", "passed_at", "ended_at"),
    ]
    for position, id_column, previous_time, time in remaining_hops:
        cycles = balanced_join(
            cycles,
            select_legs(position, id_column, time),
            [*_SCOPE, *_WALLETS],
            "inner",
            where=(col(previous_time) < col(time))
            & (col(time) <= add_duration("started_at", window)),
            many_partners=True,
        )
    return cycles.select(
        "first_id",
        "second_id",
        "third_id",
        *_WALLETS,
        "amount",
        "started_at",
        "ended_at",
    )


def _filter_cycle_legs(legs: DataFrame, window: timedelta) -> DataFrame:
    """Keep the legs whose shortest cycle (latest start to earliest end) fits within ``window``.

    Uses a running max and min per triangle to avoid a self-join.
    """
    time = unix_micros("at")
    position = col("turn")
    start = col("start")
    end = col("end")
    by_triangle = Window.partitionBy(*_SCOPE, *_WALLETS)
    before, after = (
        by_triangle.orderBy(key).rangeBetween(Window.unboundedPreceding, -1)
        for key in (time, -time)
    )
    legs = legs.withColumns(
        {"start": when(position == 0, time), "end": when(position == 2, time)}
    )
    for index in (1, 2):
        latest_start = F.max(when(position == index - 1, start)).over(before)
        legs = legs.withColumn(
            "start", when(position == index, latest_start).otherwise(start)
        )
    for index in (1, 0):
        earliest_end = F.min(when(position == index + 1, end)).over(after)
        legs = legs.withColumn(
            "end", when(position == index, earliest_end).otherwise(end)
        )
    return legs.filter(end - start <= to_micros(window)).drop("start", "end")
