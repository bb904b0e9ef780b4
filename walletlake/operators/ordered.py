"""Row numbers, lags, running totals and medians that do not need a whole group to fit in one task.

Rows are range-partitioned into evenly sized chunks. Each task processes its own chunk, and small
per-chunk aggregates carry the result across chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from walletlake.runtime import materialize

_CHUNK = "_chunk"
# monotonically_increasing_id() stores the row position in this many low bits and the partition id above.
_POSITION_BITS = 33


def _with_range_chunks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition id as ``_CHUNK``.

    The range boundaries are sampled, so materialize the result before using it more than once.
    """
    return df.repartitionByRange(*order_by).withColumn(_CHUNK, spark_partition_id())


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Prepend a column of consecutive row numbers, starting at 1. ``order_by`` must be unique."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    chunked = materialize(sorted_df.withColumn("_id", monotonically_increasing_id()))
    chunk_id = shiftright("_id", _POSITION_BITS).cast("int")
    sizes = dict(chunked.groupBy(chunk_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    chunk_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        chunk_id
    ]
    position = col("_id") % (1 << _POSITION_BITS)
    return chunked.select((chunk_offset + position).alias(output_column), *df.columns)


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row, or null for a group's first row.

    ``order_by`` must be unique within a group. Each chunk's last row is carried over to the next chunk.
    """
    chunked = materialize(_with_range_chunks(df, [*keys, *order_by]))
    group = struct(*keys)
    values = struct(*columns)
    last_row = max_by(
        struct(group.alias("group"), values.alias("values")), struct(*keys, *order_by)
    )
    boundary_rows = (
        chunked.groupBy(_CHUNK)
        .agg(last_row.alias("_last"))
        .withColumn("_last", lag("_last").over(Window.orderBy(_CHUNK)))
    )
    previous = coalesce(
        lag(values).over(Window.partitionBy(*keys, _CHUNK).orderBy(*order_by)),
        when(col("_last.group") == group, col("_last.values")),
    )
    joined = chunked.join(broadcast(boundary_rows), _CHUNK)
    return joined.select(*df.columns, previous.alias("previous"))


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``running_<column>`` and the group's ``total_<column>`` for each of the non-null ``columns``.

    ``order_by`` must be unique within a group. Null keys form their own groups.
    """
    chunked = materialize(_with_range_chunks(df, [*keys, *order_by])).withColumn(
        "_group", struct(*keys)
    )
    chunk_window = Window.partitionBy("_group", _CHUNK)
    running_window = chunk_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {}
    for name in columns:
        running_offset, total_offset = (
            coalesce(f"_{prefix}_{name}", lit(0)) for prefix in ("before", "outside")
        )
        totals[f"running_{name}"] = running_offset + F.sum(name).over(running_window)
        totals[f"total_{name}"] = total_offset + F.sum(name).over(chunk_window)
    joined = chunked.join(
        broadcast(_compute_chunk_offsets(chunked, columns)), ["_group", _CHUNK], "left"
    )
    return joined.withColumns(totals).select(*df.columns, *totals)


def _compute_chunk_offsets(chunked: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each group and chunk, sum the group's values in preceding chunks and in all other chunks.

    Only a chunk's first and last groups can cross its boundaries, so there are at most two rows per chunk.
    """
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy(_CHUNK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        chunked.groupBy("_group", _CHUNK)
        .agg(*[F.sum(name).alias(name) for name in columns])
        .select(
            "_group",
            _CHUNK,
            count("*").over(group_window).alias("_chunks"),
            *[
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in columns
            ],
            *[
                (F.sum(name).over(group_window) - col(name)).alias(f"_outside_{name}")
                for name in columns
            ],
        )
        .filter(col("_chunks") > 1)
    )


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's ``median``, ignoring nulls. For an even count, average the two middle values."""
    histogram = df.filter(col(column).isNotNull()).groupBy(*keys, column).count()
    midpoint = col("total_count") / 2
    running_count = col("running_count")
    return (
        with_running_totals(histogram, keys, [column], ["count"])
        .filter(midpoint.between(running_count - col("count"), running_count))
        .groupBy(*keys)
        .agg(avg(column).alias("median"))
    )
