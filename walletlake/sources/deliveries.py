"""Read source tables from a delivery folder, each stored as ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from walletlake.datasets import CUSTOMERS, Dataset
from walletlake.runtime import create_small_dataframe
from walletlake.sources.folders import Folder

LANDING_SCHEMA = (
    "file_id bigint, batch_id string, dataset string, file_name string, "
    "delivery_date date, content binary"
)
VERDICT_SCHEMA = (
    "review_id bigint, transaction_id string, reviewed_at timestamp, is_fraud boolean"
)
PREFIX_SCHEMA = "prefix string, operator_code string, delivery_date date"


@dataclass(frozen=True)
class DeliveryReader:
    """Source table reader that uses explicit schemas to avoid a Spark job for schema inference."""

    spark: SparkSession
    folder: str

    def raw(self, dataset: Dataset) -> DataFrame:
        """Read all delivered records of a dataset as unparsed strings."""
        return self._read(dataset.table, dataset.raw_schema)

    def customer_extracts(self) -> DataFrame:
        """Read the full customer snapshots, each identified by its ``delivery_date``."""
        return self._read("customer_extracts", CUSTOMERS.raw_schema)

    def landing_files(self) -> DataFrame:
        """Read the CSV files awaiting ingestion, one per row. Null content indicates a missing file."""
        return self._read("landing_files", LANDING_SCHEMA)

    def fraud_reviews(self) -> DataFrame:
        """Read analysts' fraud verdicts on transactions."""
        return self._read("fraud_reviews", VERDICT_SCHEMA)

    def number_prefixes(self) -> DataFrame:
        """Read the optional phone numbering plan as strings, or return an empty DataFrame if absent."""
        if not (Folder(self.spark, self.folder) / "number_prefixes.parquet").exists():
            return create_small_dataframe(self.spark, [], PREFIX_SCHEMA)
        return self._read("number_prefixes", PREFIX_SCHEMA)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")
