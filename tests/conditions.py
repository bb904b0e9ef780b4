"""Simulate large-scale execution and failures that small, single-machine tests would not trigger."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from walletlake.runtime import ROWS_PER_SLICE, changed_settings
from walletlake.sources.folders import Folder


@contextmanager
def large_data_plans(spark: SparkSession) -> Iterator[None]:
    """Force large-table execution plans on small tables: no broadcast joins, salted keys, many chunks."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        ROWS_PER_SLICE: "8",
    }
    with changed_settings(spark, settings):
        yield


@contextmanager
def stopped_before_commit(table: Folder) -> Iterator[None]:
    """Inject and expect a failure after the job writes its rows but before it commits to ``table``."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.path.startswith(table.path):
            raise OSError("stopped on purpose")
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Folder, "publish_text", publish_or_fail)
        yield


def collect_with_shuffle_loss(df: DataFrame) -> list[tuple]:
    """Collect one partition at a time, dropping all shuffle output in between to simulate executor loss."""
    spark_env = df.sparkSession.sparkContext._jsc.sc().env()
    rows = []
    for _, partition_rows in groupby(
        df.select("*", spark_partition_id()).toLocalIterator(), itemgetter(-1)
    ):
        rows += [row[:-1] for row in partition_rows]
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return rows


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job with a very low broadcast threshold and return the size of its shuffle files in bytes."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for folder in local_dirs
            for file in Path(folder).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500"}):
        job()
    return sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in existing_files
    )
