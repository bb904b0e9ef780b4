"""Helpers for running NumPy code on DataFrame rows inside Spark tasks.

Rows are transferred in Arrow batches. Functions receive each row as a tuple, with numeric array columns
converted to NumPy arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import chain
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from walletlake.runtime import changed_settings, create_scratch_folder, scratch_scope

Item = TypeVar("Item")
Rows = Iterator[tuple]

_BATCH_ROWS = 256
_BATCH_BYTES = 4 << 20
_CHUNK_OVERHEAD_BYTES = 256
_LOW_DISK_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def batch_by_weight(
    items: Iterable[Item], weight_fn: Callable[[Item], int], target_weight: int
) -> Iterator[list[Item]]:
    """Group items into batches, yielding each batch once its total weight reaches ``target_weight``."""
    batch, batch_weight = [], 0
    for item in items:
        batch.append(item)
        batch_weight += weight_fn(item)
        if batch_weight >= target_weight:
            yield batch
            batch, batch_weight = [], 0
    if batch:
        yield batch


def _column_to_list(column: pa.Array) -> list:
    if pa.types.is_list(column.type):
        values = column.values.to_numpy()
        offsets = column.offsets.to_pylist()
        return [values[start:end] for start, end in zip(offsets, offsets[1:])]
    return (
        column.to_pylist()
        if column.null_count
        else column.to_numpy(zero_copy_only=False).tolist()
    )


def _rows(columns: Sequence[pa.Array]) -> Rows:
    for start in range(0, len(columns[0]), _BATCH_ROWS):
        yield from zip(
            *(_column_to_list(column.slice(start, _BATCH_ROWS)) for column in columns)
        )


def _estimate_chunk_bytes(chunk: tuple) -> int:
    variable_size = sum(
        sum(map(len, column)) for column in chunk if isinstance(column, list)
    )
    return _CHUNK_OVERHEAD_BYTES + 8 * len(chunk) * len(chunk[-1]) + variable_size


def _to_record_batch(chunks: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    chunk_indices = np.repeat(
        np.arange(len(chunks)), [len(chunk[-1]) for chunk in chunks]
    )

    def build_column(parts: tuple, arrow_type: pa.DataType) -> pa.Array:
        if isinstance(parts[0], np.ndarray):
            return pa.array(np.concatenate(parts), arrow_type)
        if isinstance(parts[0], list):
            return pa.array(chain.from_iterable(parts), arrow_type)
        return pa.array(parts, arrow_type).take(chunk_indices)

    return pa.record_batch(
        list(map(build_column, zip(*chunks), schema.types)), schema=schema
    )


def map_partitions(
    df: DataFrame, job: Callable[[Rows], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply ``job`` to each partition's rows. It must yield output chunks as tuples of columns.

    Each column is a NumPy array, a list of strings or arrays, or a scalar repeated for every row in the
    chunk. The last column must not be a scalar.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = job(row for batch in batches for row in _rows(batch.columns))
        non_empty_chunks = (chunk for chunk in chunks if len(chunk[-1]))
        for chunk_batch in batch_by_weight(
            non_empty_chunks, _estimate_chunk_bytes, _BATCH_BYTES
        ):
            yield _to_record_batch(chunk_batch, arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def apply_row_udf(
    fn_factory: Callable[[], Callable], return_type: str, *columns: Column | str
) -> Column:
    """Apply a row-wise function as an Arrow UDF. ``fn_factory`` creates the function once per task."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_fn = fn_factory()
        for batch in batches:
            yield pa.array([row_fn(*row) for row in _rows(batch.flatten())], arrow_type)

    return arrow_udf(process_batches, spark_type)(struct(*columns))


def stored_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to write its result to shared scratch space and free intermediate data.

    Shuffle files are deleted once the step that reads them is materialized, and intermediate tables are
    deleted at the end, so peak disk usage depends on the largest step rather than the sum of all steps.
    """

    @wraps(job)
    def wrapper(df: DataFrame, *args: object) -> DataFrame:
        spark = df.sparkSession
        path = (create_scratch_folder(spark) / "result").path
        with scratch_scope(spark), changed_settings(spark, _LOW_DISK_SPARK_CONF):
            result = job(df, *args)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper
