"""The bronze zone: append-only Parquet per dataset and a log of every delivered file.

Records are stored in ``<dataset>/ingestion_date=<day>/_load=<id>/``. A load becomes visible when its
files are committed to the log, so an interrupted load exposes no data and can safely be rerun.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import pairwise
from urllib.parse import quote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    posexplode,
    when,
)

from walletlake.datasets import DATASETS, Dataset
from walletlake.operators.frames import union_with_label
from walletlake.operators.joins import balanced_join
from walletlake.runtime import (
    batched_listing,
    map_concurrently,
    materialize,
    scratch_scope,
    create_small_dataframe,
)
from walletlake.sources.csv_files import get_extra_field, parse_columns
from walletlake.sources.csv_folders import parse_files
from walletlake.sources.folders import Folder
from walletlake.sources.tables import Table

LINEAGE_COLUMNS = ("_ingested_at", "_source_file", "_batch_id")
FILES_PER_LOAD = 100_000

# A file that failed for one of these reasons is retried when it is resubmitted.
_UNREAD_STATUSES = ("MISSING", "UNREADABLE")
_COLUMNS = {dataset.name: dataset.columns for dataset in DATASETS}
_ADDED_COLUMNS = (
    "_extra_fields array<struct<name: string, value: string>>, _ingested_at string, "
    "_source_file string, _batch_id string, _file_id bigint, ingestion_date date, _load string"
)
_LOG_SCHEMA = (
    "file_id bigint, batch_id string, dataset string, file_name string, delivery_date date, "
    "unusual_header array<string>, status string, failure string, error_message string, "
    "rows_read bigint, output_partition string"
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BronzeZone:
    """The bronze zone rooted at ``folder``."""

    folder: Folder

    @property
    def _log(self) -> Table:
        return Table(self.folder / "ingestion.log")

    @property
    def _withdrawn(self) -> Table:
        return Table(self.folder / "withdrawal.log")

    def loads(self) -> list[str]:
        """Return the ids of the committed loads, oldest first."""
        return self._log.labels()

    def outcomes(self) -> DataFrame:
        """Return one row per processed file, with its ingestion status and any failure reason."""
        if not self._log.exists():
            return create_small_dataframe(self.folder.spark, [], _LOG_SCHEMA)
        return self._log.read()

    def ingest(self, files: DataFrame, files_per_load: int = FILES_PER_LOAD) -> None:
        """Ingest the landing ``files`` that are not in the log yet, committing each load separately.

        Each row holds a file's ``content`` or its ``path``. A bad file is logged without affecting the
        others. Files are identified by ``file_id``, so a corrected file needs a new id. A missing file
        can still be ingested if it arrives late.
        """
        for load in self.pending_loads(files, files_per_load):
            self.store(load)

    def pending_loads(
        self, files: DataFrame, files_per_load: int = FILES_PER_LOAD
    ) -> list[DataFrame]:
        """Split the pending files into id ranges of about ``files_per_load`` files each."""
        pending = self._not_logged(files)
        file_id = col("file_id")
        num_loads = math.ceil(pending.select(file_id).count() / files_per_load)
        if num_loads <= 1:
            return [pending] * num_loads
        quantiles = [index / num_loads for index in range(1, num_loads)]
        bounds = sorted(
            set(pending.agg(approx_percentile(file_id, quantiles)).first()[0])
        )
        inner_ranges = [
            (file_id > low) & (file_id <= high) for low, high in pairwise(bounds)
        ]
        return [
            pending.filter(in_range)
            for in_range in (file_id <= bounds[0], *inner_ranges, file_id > bounds[-1])
        ]

    def withdraw(self, batches: DataFrame) -> None:
        """Soft-delete the records of each ``batch_id``. Their files are retained for auditing."""
        new_batches = batches.select("batch_id").dropna().distinct()
        if self._withdrawn.exists():
            new_batches = new_batches.join(
                self._withdrawn.read(), "batch_id", "left_anti"
            )
        if not new_batches.isEmpty():
            self._withdrawn.append(new_batches)

    def version(self) -> int:
        """Return a version number that increases with every load and every withdrawal."""
        return len(self.loads()) + self._withdrawn.version()

    def read(self, dataset: str, loads: Sequence[str] | None = None) -> DataFrame:
        """Read all partitions of a dataset, from all committed loads or from the given ones."""
        spark = self.folder.spark
        folder = self._dataset_folder(dataset)
        schema = ", ".join(
            [*(f"{name} string" for name in _COLUMNS.get(dataset, ())), _ADDED_COLUMNS]
        )
        loads = self.loads() if loads is None else loads
        if not loads or not folder.exists():
            return create_small_dataframe(spark, [], schema).drop("_load")
        with batched_listing(spark):
            df = spark.read.schema(schema).parquet(folder.path)
        df = df.filter(col("_load").isin(*loads)).drop("_load")
        if not self._withdrawn.exists():
            return df
        return balanced_join(
            df, self._withdrawn.read().toDF("_batch_id"), ["_batch_id"], "left_anti"
        )

    def read_wide(self, dataset: str) -> DataFrame:
        """Read a known or unknown dataset, with a column for every header field found in its files."""
        df = self.read(dataset)
        headers = (
            self.outcomes()
            .filter(col("dataset") == dataset)
            .select(posexplode("unusual_header"))
        )
        positions = dict(headers.groupBy("col").min("pos").collect())
        used_names = {"", *map(str.lower, df.columns)}
        extra_columns = []
        for name in sorted(positions, key=lambda name: (positions[name], name)):
            # Spark column names are case-insensitive, so a name differing only by case stays in _extra_fields.
            if name.lower() not in used_names:
                used_names.add(name.lower())
                extra_columns.append(get_extra_field(name))
        return df.select("*", *extra_columns)

    def raw(self, dataset: Dataset, loads: Sequence[str] | None = None) -> DataFrame:
        """Read a dataset in the schema the silver jobs expect: its columns, delivery date and lineage."""
        delivery_date = col("ingestion_date").alias("delivery_date")
        return self.read(dataset.name, loads).select(
            *dataset.columns, delivery_date, *LINEAGE_COLUMNS
        )

    def datasets(self) -> list[str]:
        """Return the names of the datasets with at least one successfully ingested file."""
        accepted = self.outcomes().filter(col("status") == "SUCCESS")
        return [row.dataset for row in accepted.select("dataset").distinct().collect()]

    def lineage(self) -> DataFrame:
        """Return the ``dataset``, ``ingestion_date`` and lineage of every stored record."""
        names = self.datasets() or [DATASETS[0].name]
        columns = ["ingestion_date", *LINEAGE_COLUMNS]
        loads = self.loads()
        return union_with_label(
            "dataset", {name: self.read(name, loads).select(columns) for name in names}
        )

    def locations(self) -> list[str]:
        """Return the folders of plain Parquet files written by committed loads."""
        return self._load_folders(finished=True)

    def unused_folders(self) -> list[str]:
        """Return the folders of uncommitted loads, whether interrupted or still in progress."""
        return self._load_folders(finished=False)

    def _load_folders(self, finished: bool) -> list[str]:
        loads = set(self.loads())
        paths = self.folder.find("*/ingestion_date=*/_load=*")
        return [
            (self.folder / path).uri()
            for path in paths
            if (path.split("=")[-1] in loads) == finished
        ]

    def _dataset_folder(self, dataset: str) -> Folder:
        """Return a dataset's folder. The name comes from input data, so escape it to prevent path traversal."""
        return self.folder / (quote(dataset, safe="").replace(".", "%2E") or "%")

    def _not_logged(self, files: DataFrame) -> DataFrame:
        """Return the files that are not in the log yet or can be retried.

        The log is first filtered to the incoming ids, so its growth never forces a shuffle of file content.
        """
        if not self._log.exists():
            return files
        logged = self._log.read().join(files.select("file_id"), "file_id", "left_semi")
        is_retryable = coalesce(col("failure").isin(*_UNREAD_STATUSES), lit(False))
        file_statuses = logged.groupBy("file_id").agg(
            F.min(is_retryable).alias("_never_read")
        )
        is_still_missing = isnull("path" if "path" in files.columns else "content")
        should_skip = ~col("_never_read") | is_still_missing
        return balanced_join(
            files, file_statuses, ["file_id"], "left_anti", where=should_skip
        )

    def store(self, files: DataFrame) -> None:
        """Write and commit one of the ``pending_loads``. Files in a table are parsed directly into the zone."""
        with scratch_scope(files.sparkSession):
            self._store(parse_files(files))

    def _store(self, records: DataFrame) -> None:
        file_summaries = materialize(records.filter(col("record").isNull()))
        load_id = uuid.uuid4().hex
        ingested_at = datetime.now(timezone.utc).isoformat()
        file_counts = file_summaries.groupBy("dataset", "failure").count().collect()
        map_concurrently(
            records.sparkSession,
            lambda name: self._append(records, name, load_id, ingested_at),
            [dataset for dataset, failure, _ in file_counts if not failure],
        )
        self._log.merge(
            _build_log_entries(file_summaries),
            ["file_id"],
            _get_latest_log_entries,
            load_id,
        )
        if num_failed := sum(count for _, failure, count in file_counts if failure):
            logger.warning(
                "Refused %d files; the ingestion log gives the reasons", num_failed
            )

    def _append(
        self, records: DataFrame, dataset: str, load_id: str, ingested_at: str
    ) -> None:
        df = parse_columns(
            records.filter(col("dataset") == dataset),
            _COLUMNS.get(dataset, ()),
            lit(ingested_at).alias("_ingested_at"),
            col("file_name").alias("_source_file"),
            col("batch_id").alias("_batch_id"),
            col("file_id").alias("_file_id"),
            col("delivery_date").alias("ingestion_date"),
            lit(load_id).alias("_load"),
        )
        rebalanced = df.hint("rebalance", "ingestion_date")
        writer = rebalanced.write.mode("append").partitionBy("ingestion_date", "_load")
        writer.parquet(self._dataset_folder(dataset).path)


def _build_log_entries(files: DataFrame) -> DataFrame:
    is_accepted = col("failure").isNull()
    partition = concat_ws(
        "/ingestion_date=", "dataset", col("delivery_date").cast("string")
    )
    return files.select(
        "file_id",
        "batch_id",
        "dataset",
        "file_name",
        "delivery_date",
        when(is_accepted, col("unusual_header")).alias("unusual_header"),
        when(is_accepted, "SUCCESS").otherwise("FAILED").alias("status"),
        "failure",
        "error_message",
        "rows_read",
        when(is_accepted, partition).alias("output_partition"),
        lit(True).alias("is_new"),
    )


def _get_latest_log_entries(entries: DataFrame) -> DataFrame:
    """Keep the latest log entry per file, so a late-arriving file replaces its earlier failed entry."""
    has_new = F.max("is_new").over(Window.partitionBy("file_id"))
    return (
        entries.withColumn("is_new", col("is_new").eqNullSafe(has_new))
        .filter("is_new")
        .drop("is_new")
    )
