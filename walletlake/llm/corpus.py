"""Reader for a folder of corpus tables, each stored as ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Corpus:
    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
        return self._read("documents")

    def benchmark(self) -> DataFrame:
        """Read the evaluation items that must be held out from training: ``item_id`` and ``text``."""
        return self._read("benchmark")

    def labels(self) -> DataFrame:
        """Read the labels for a subset of documents: ``doc_id`` and the 0/1 flags ``quality`` and ``toxic``."""
        return self._read("labels")

    def pages(self) -> DataFrame:
        """Read the crawled pages: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")
