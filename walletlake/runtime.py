"""Spark session utilities: scratch space, materialization of intermediate results and size checks."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from walletlake.sources.folders import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

ROWS_PER_SLICE = "spark.walletlake.rows_per_slice"

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lets a task write the silver and quarantine partitions concurrently, without sorting by layer.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    # Every increment reuses the same plans, and there are more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_ROW_WISE_OPERATORS = {
    "Filter",
    "Generate",
    "Project",
    "SubqueryAlias",
    "Union",
    "View",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_listing_lock = threading.Lock()
_scope_folder: ContextVar[Folder | None] = ContextVar("scope_folder", default=None)


def build_session(
    app_name: str = "walletlake",
    master: str | None = None,
    settings: dict | None = None,
) -> SparkSession:
    """Return a session for the CLI. Resource sizing is left to ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def unsorted_writes(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Let each task in this block write a few ``partitions`` concurrently, avoiding a sort that could spill."""
    # Spark falls back to sorting once the writer limit is reached, so it must exceed the partition count.
    max_writers = max(int(spark.conf.get(_MAX_CONCURRENT_WRITERS_KEY)), partitions + 1)
    with changed_settings(spark, {_MAX_CONCURRENT_WRITERS_KEY: str(max_writers)}):
        yield


def _get_checkpoint_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return Folder(spark, root)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="walletlake-"))
    return Folder(spark, sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application exits."""
    return _get_checkpoint_root(spark).make_temporary()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the DataFrames materialized in this block in a temporary folder that is deleted on exit.

    They are not needed once a job has written its output, and a stream would accumulate them indefinitely.
    """
    with _get_checkpoint_root(spark).temporary() as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


@contextmanager
def batched_listing(spark: SparkSession) -> Iterator[None]:
    """List the files of tables opened in this block with one task per core instead of one per folder.

    Starting a task costs far more than listing a folder. An explicit user setting takes precedence.
    """
    with _listing_lock:
        if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is not None:
            yield
            return
        spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
        try:
            yield
        finally:
            spark.conf.unset(_LISTING_PARALLELISM_KEY)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to shared scratch space and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint()``
    it also gives downstream steps column pruning and accurate size statistics.
    """
    parent = _scope_folder.get() or create_scratch_folder(df.sparkSession)
    path = (parent / uuid.uuid4().hex).path
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count, which comes from the Parquet footers."""
    materialized_df = materialize(df)
    return materialized_df, materialized_df.count()


def is_plain_scan(df: DataFrame) -> bool:
    """Check whether the plan of ``df`` contains only scans and row-wise operators."""

    def is_row_wise(node: JavaObject) -> bool:
        java_children = node.children()
        children = [java_children.apply(index) for index in range(java_children.size())]
        return not children or (
            node.nodeName() in _ROW_WISE_OPERATORS and all(map(is_row_wise, children))
        )

    return is_row_wise(df._jdf.queryExecution().analyzed())


def ensure_materialized(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so that it is cheap to reread, unless it is already a plain scan."""
    return df if is_plain_scan(df) else materialize(df)


def can_broadcast(df: DataFrame) -> bool:
    """Check the size of ``rows`` against ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_per_slice(spark: SparkSession) -> int:
    """Return the row count above which a skewed join key is split across several tasks."""
    return int(spark.conf.get(ROWS_PER_SLICE, "50000"))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of known size from a few tuples, without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on the items concurrently, so that small tables do not wait for large ones."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent jobs concurrently, and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
