"""Streaming jobs for the warehouse layers. They share their logic with the batch jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from walletlake.datasets import CUSTOMERS, TRANSACTIONS
from walletlake.plans.bronze.zone import BronzeZone
from walletlake.plans.gold.snapshot import snapshot_extracts
from walletlake.plans.gold.star import Dimensions, enrich
from walletlake.plans.lake import Lake
from walletlake.plans.silver.incremental import merge_increment
from walletlake.plans.silver.validation import SILVER, ReferenceData
from walletlake.sources.deliveries import LANDING_SCHEMA
from walletlake.sources.folders import Folder
from walletlake.sources.tables import Table
from walletlake.streaming.jobs import StreamJob


class BronzeIngest(StreamJob):
    """Ingest landing files as they arrive. The bronze log tracks which files have been processed."""

    name = "bronze_ingest"
    schema = LANDING_SCHEMA

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        BronzeZone(self.lake.bronze).ingest(batch_df)


class SilverUpsert(StreamJob):
    """Upsert raw transactions into silver and quarantine, handling out-of-order versions."""

    name = "silver_upsert"
    schema = TRANSACTIONS.raw_schema

    def __init__(self, lake: Lake, reference_data: ReferenceData) -> None:
        super().__init__(lake)
        self.registry = reference_data

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        merge_increment(self.lake, batch_df, self.registry, batch_label)


class CustomerHistory(StreamJob):
    """Merge customer extracts into the SCD Type 2 history. Extracts must arrive complete and in order."""

    name = "customer_history"
    schema = CUSTOMERS.raw_schema

    def __init__(self, lake: Lake, run_date: date) -> None:
        super().__init__(lake)
        self.run_date = run_date

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        snapshot_extracts(self.lake, batch_df, self.run_date)

    def start(
        self,
        source_dir: Folder,
        interval: str | None = None,
        most_bytes: int | None = None,
    ) -> StreamingQuery:
        if most_bytes:
            raise ValueError(
                "A limit on bytes could split an extract, which must be cleaned as a whole."
            )
        return super().start(source_dir, interval)


class FactEnrichment(StreamJob):
    """Append cleaned transactions enriched with point-in-time customer, agent and operator attributes."""

    name = "fact_enrichment"
    schema = (
        "transaction_id string, initiated_at timestamp, amount double, "
        "sender_msisdn string, agent_id string, operator_code string"
    )

    def __init__(self, lake: Lake, dimensions: Dimensions) -> None:
        super().__init__(lake)
        self.dimensions = dimensions
        self.enriched = Table(self.folder / "rows")

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        if batch_label not in self.enriched.labels():
            self._append(batch_df, batch_label)

    def start(
        self,
        source_dir: Folder,
        interval: str | None = None,
        most_bytes: int | None = None,
    ) -> StreamingQuery:
        """Stream from the silver commit log in ``source_dir``, falling back to a plain directory of cleaned rows.

        The commit log distinguishes committed writes from aborted ones, and silver from quarantine. When
        it is used, each micro-batch contains everything committed since the previous one.
        """
        source_table = Table(source_dir, ["layer"])
        if not source_table.exists():
            return super().start(source_dir, interval, most_bytes)
        if most_bytes:
            raise ValueError(
                "A table is followed commit by commit, so a limit on bytes cannot apply."
            )
        commits_df = self.lake.spark.readStream.schema("number bigint").json(
            source_table.commit_log.path
        )
        return self._run(
            commits_df, lambda _, batch_label: self._catch_up(source_table), interval
        )

    def _catch_up(self, table: Table) -> None:
        """Enrich silver rows from unprocessed writes. Each transaction ID is processed once, even if rewritten."""
        processed = set(self.enriched.labels())
        new_writes = {
            part: write
            for part in table.parts([SILVER])
            if (write := part.split("/")[0]) not in processed
        }
        new_df = table.read_parts(list(new_writes)).to(StructType.fromDDL(self.schema))
        if self.enriched.exists():
            new_df = new_df.join(
                self.enriched.read().select(TRANSACTIONS.key),
                TRANSACTIONS.key,
                "left_anti",
            )
        self._append(new_df, *sorted(set(new_writes.values())))

    def _append(self, df: DataFrame, *labels: str) -> None:
        customer_columns = ["customer_id", "kyc_level", "customer_status"]
        enriched_df = enrich(
            df,
            self.dimensions,
            customer_columns,
            agent=["city"],
            operator=["operator_name"],
        )
        enriched_df = enriched_df.drop("sender_msisdn", "agent_id", "operator_code")
        self.enriched.append(
            enriched_df.withColumnRenamed("city", "agent_city"), *labels
        )
