"""Storage locations of the warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from walletlake.datasets import Dataset
from walletlake.runtime import create_scratch_folder
from walletlake.sources.folders import Folder
from walletlake.sources.tables import Table, find_tables


@dataclass(frozen=True)
class Lake:
    """The root folder of a warehouse, on a file system that all executors share."""

    root: Folder

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Lake:
        """Open the lake at a path, which need not exist yet."""
        return cls(Folder(spark, path))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty temporary lake that lasts until the application exits."""
        return cls(create_scratch_folder(spark))

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    @property
    def bronze(self) -> Folder:
        """The folder of the bronze zone."""
        return self.root / "bronze"

    def cleaned(self, dataset: Dataset) -> Table:
        """Return the table holding a dataset's silver and quarantine partitions.

        Both are written in one pass, and records move between them in a single commit. Upserts add a
        third partition of narrow count rows, so read the records with ``silver.build.read_cleaned``.
        """
        return Table(self.root / "cleaned" / dataset.name, ["layer"])

    def staging(self, dataset: Dataset) -> Table:
        """Return a dataset's staging table."""
        return Table(self.root / "staging" / f"stg_{dataset.name}")

    def snapshot(self) -> Table:
        """Return the customer snapshot, partitioned by state so new runs do not rewrite closed versions."""
        return Table(self.root / "snapshots" / "customer_snapshot", ["state"])

    def gold(self, name: str) -> Table:
        """Return a gold dimension or fact table."""
        return Table(self.root / "gold" / name)

    def fact_by_day(self) -> Table:
        """Return the fact table, partitioned by date so a refresh rewrites only affected partitions."""
        return Table(
            self.gold("fact_transaction").folder, ["transaction_date"], cluster=True
        )

    def report(self, name: str) -> Table:
        """Return the table that stores the results of a check."""
        return Table(self.root / "reports" / name)

    def stream(self, name: str) -> Folder:
        """Return the folder for a streaming job's checkpoint and tables, which must be kept together."""
        return self.root / "streams" / name

    def tables(self) -> dict[str, Table]:
        """Return all existing tables, keyed by their path in the lake."""
        return {
            **find_tables(self.root, "*/*"),
            **find_tables(self.root, "streams/*/*"),
        }
