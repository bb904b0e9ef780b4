"""Run streaming jobs and backfill them from historical data.

Rows can arrive weeks late and must still be processed, so no watermark could safely expire Spark's
built-in state. The jobs keep state in tables instead and read only the days a micro-batch affects.
"""

from __future__ import annotations

import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from walletlake.plans.lake import Lake
from walletlake.runtime import scratch_scope, unsorted_writes
from walletlake.sources.folders import Folder

# A backfill splits each batch into one file per core, unless the files would have fewer rows than this.
_MIN_ROWS_PER_FILE = 10_000


class StreamJob(ABC):
    """A job that applies each micro-batch of a stream to stored tables exactly once.

    ``schema`` declares the columns that the job reads from the input files.
    """

    name: str
    schema: str

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self.folder = lake.stream(self.name)

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Apply a micro-batch. An interrupted batch is replayed on restart with the same ``label``."""

    def start(
        self,
        input_dir: Folder,
        trigger_interval: str | None = None,
        most_bytes: int | None = None,
    ) -> StreamingQuery:
        """Stream Parquet files from anywhere under ``input_dir``, resuming from the checkpoint.

        ``most_bytes`` is a soft limit on micro-batch size. Without a ``trigger_interval`` such as
        ``"1 minute"``, the job stops after processing all available files.
        """
        reader = self.lake.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if most_bytes:
            reader = reader.option("maxBytesPerTrigger", most_bytes)
        return self._run(reader.parquet(input_dir.path), self.apply, trigger_interval)

    def _run(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, str], None],
        trigger_interval: str | None,
    ) -> StreamingQuery:
        checkpoint = self.folder / "checkpoint"
        checkpoint_id = _get_checkpoint_id(checkpoint)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.lake.spark):
                handler(batch_df, f"{checkpoint_id}-{batch_id}")

        return (
            stream_df.writeStream.option("checkpointLocation", checkpoint.path)
            .foreachBatch(process_batch)
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .start()
        )


def _get_checkpoint_id(checkpoint: Folder) -> str:
    """Get or create the checkpoint's unique ID, used to prefix batch labels.

    Batch IDs restart at 0 with a new checkpoint and must not be mistaken for replays.
    """
    if not (checkpoint / "series").exists():
        checkpoint.publish_text("series", uuid.uuid4().hex[:12])
    return checkpoint.read_text("series")


def backfill(job: StreamJob, history_df: DataFrame, max_batches: int = 3) -> None:
    """Replay historical data through a new job in delivery order, in batches of whole days.

    The data is split in a single pass. The job stops after each batch and resumes from its
    checkpoint for the next.
    """
    backlog_dir = job.folder / "backlog"
    input_dir = job.folder / "inbox"
    _split_by_delivery_date(
        history_df, StructType.fromDDL(job.schema).names, max_batches, backlog_dir
    )
    for partition_dir in backlog_dir.find("first_day=*"):
        (backlog_dir / partition_dir).move_to(input_dir / partition_dir)
        job.start(input_dir).awaitTermination()


def _split_by_delivery_date(
    history_df: DataFrame, columns: list[str], max_batches: int, target: Folder
) -> None:
    counts_by_day = dict(history_df.groupBy("delivery_date").count().collect())
    if not counts_by_day:
        history_df.select(columns).write.parquet((target / "first_day=none").path)
        return
    first_days = sorted(counts_by_day)[:: math.ceil(len(counts_by_day) / max_batches)]
    first_day = coalesce(
        *[when(col("delivery_date") >= day, day) for day in reversed(first_days)]
    )
    num_files = len(first_days) * target.spark.sparkContext.defaultParallelism
    rows_per_file = max(
        math.ceil(sum(counts_by_day.values()) / num_files), _MIN_ROWS_PER_FILE
    )
    writer = history_df.select(
        *columns, first_day.alias("first_day")
    ).write.partitionBy("first_day")
    with unsorted_writes(history_df.sparkSession, len(first_days)):
        writer.option("maxRecordsPerFile", rows_per_file).parquet(target.path)
