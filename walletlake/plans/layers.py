"""A common interface for reports to read the layers, whether or not a lake has been built.

Given a lake, a report scans only the columns it needs from the stored tables. Given a folder of
delivered tables, it computes the same rows on the fly without writing any tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from walletlake.datasets import AGENTS, CUSTOMERS, OPERATORS, TRANSACTIONS, Dataset
from walletlake.operators.rules import passes_rules
from walletlake.plans.bronze.zone import BronzeZone
from walletlake.plans.gold import snapshot, star
from walletlake.plans.lake import Lake
from walletlake.plans.periods import Period
from walletlake.plans.silver.build import clean, read_cleaned, read_silver
from walletlake.plans.silver.cleaning import get_latest_versions
from walletlake.plans.silver.validation import QUARANTINE, ReferenceData, customer_rules
from walletlake.runtime import materialize, run_concurrently
from walletlake.sources.csv_files import parse_columns
from walletlake.sources.csv_folders import list_batch_files, parse_files
from walletlake.sources.deliveries import DeliveryReader


class Layers:
    """Layers computed from delivered tables. ``columns`` arguments list the columns the caller needs."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.deliveries = DeliveryReader(spark, folder)

    def raw(self, dataset: Dataset) -> DataFrame:
        """Return every delivered record of a dataset, with values as strings."""
        return self.deliveries.raw(dataset)

    def raw_for(self, dataset: Dataset, *columns: str) -> DataFrame:
        """Return the raw columns needed to compute the cleaned values of ``columns``.

        Deduplication breaks ties on columns from left to right, which prevents Spark's column pruning.
        Versions that match through the last requested column are interchangeable, so later columns
        can be skipped. No validation rule uses a column after ``dataset.dated_by``.
        """
        if not columns or not dataset.dated_by:
            return self.raw(dataset)
        last_index = max(map(dataset.columns.index, (*columns, dataset.dated_by)))
        return self.raw(dataset).select(
            *dataset.columns[: last_index + 1], "delivery_date"
        )

    def registry(self) -> ReferenceData:
        """Return the reference data used to validate transactions."""
        return ReferenceData.from_raw(self.raw(AGENTS), self.raw(OPERATORS))

    def cleaned(self, dataset: Dataset, *columns: str) -> DataFrame:
        """Return silver and quarantined records, with delivery date, layer and rejection reasons."""

        def read_raw(requested_dataset: Dataset) -> DataFrame:
            return (
                self.raw_for(dataset, *columns)
                if requested_dataset is dataset
                else self.raw(requested_dataset)
            )

        return clean(read_raw, dataset, Period.of(self.spark).run_date)

    def quarantine(self, dataset: Dataset, *columns: str) -> DataFrame:
        """Return the quarantined records with their rejection reasons."""
        return self.cleaned(dataset, *columns).filter(col("layer") == QUARANTINE)

    def silver(self, dataset: Dataset, *columns: str) -> DataFrame:
        """Return the current, valid records."""
        raw_df = self.raw_for(dataset, *columns)
        latest_df = get_latest_versions(raw_df, dataset)
        if dataset is TRANSACTIONS:
            latest_df = self.registry().accept(latest_df, raw_df)
        elif dataset is CUSTOMERS:
            latest_df = latest_df.filter(
                passes_rules(customer_rules(Period.of(self.spark).run_date))
            )
        return latest_df.select(*(columns or dataset.columns))

    def transactions(self, through: str = "initiated_at") -> DataFrame:
        """Return the silver transactions, with their columns up to and including ``through``."""
        columns = TRANSACTIONS.columns
        return self.silver(TRANSACTIONS, *columns[: columns.index(through) + 1])

    def customer_versions(self) -> DataFrame:
        """Return the customer history, without surrogate keys."""
        states = snapshot.clean_extracts(
            self.deliveries.customer_extracts(), Period.of(self.spark).run_date
        )
        return snapshot.customer_versions(states)

    def dim_operator(self) -> DataFrame:
        """Return only the operator dimension."""
        return star.operator_dimension(self.silver(OPERATORS))

    def dimensions(self) -> star.Dimensions:
        """Return the customer, agent and operator dimensions."""
        dimension_dfs = run_concurrently(
            self.spark,
            lambda: star.customer_dimension(self.customer_versions()),
            lambda: star.agent_dimension(self.silver(AGENTS)),
            self.dim_operator,
        )
        return star.Dimensions(*dimension_dfs)

    def fact(self) -> DataFrame:
        """Return the transaction fact table."""
        inputs = run_concurrently(
            self.spark,
            lambda: self.silver(TRANSACTIONS, *star.FACT_INPUTS),
            self.dimensions,
        )
        return star.transaction_fact(*inputs)

    def report(self, name: str, df: DataFrame) -> None:
        """Register a job's side output as the temp view ``name``. ``StoredLayers`` also writes it."""
        df.createOrReplaceTempView(name)


class StoredLayers(Layers):
    """Layers read from a lake's stored tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.lake = Lake.at(spark, folder)

    def raw(self, dataset: Dataset) -> DataFrame:
        return (
            BronzeZone(self.lake.bronze)
            .raw(dataset)
            .select(*dataset.columns, "delivery_date")
        )

    def cleaned(self, dataset: Dataset, *columns: str) -> DataFrame:
        return read_cleaned(self.lake, dataset)

    def silver(self, dataset: Dataset, *columns: str) -> DataFrame:
        return read_silver(self.lake, dataset).select(*(columns or dataset.columns))

    def customer_versions(self) -> DataFrame:
        return snapshot.read_snapshot(self.lake)

    def dim_operator(self) -> DataFrame:
        return self.lake.gold("dim_operator").read()

    def dimensions(self) -> star.Dimensions:
        return star.Dimensions.stored(self.lake)

    def fact(self) -> DataFrame:
        return self.lake.gold("fact_transaction").read()

    def report(self, name: str, df: DataFrame) -> None:
        self.lake.report(name).replace(df)
        super().report(name, self.lake.report(name).read())


class CsvLayers(Layers):
    """Layers computed from CSV files without ingesting them. Invalid files are skipped."""

    def __init__(self, spark: SparkSession, folder: str, files: DataFrame) -> None:
        super().__init__(spark, folder)
        self._records = parse_files(files)
        self._parsed: dict[str, DataFrame] = {}

    def verdicts(self) -> DataFrame:
        """Return one row per file, with its ``failure`` and ``rows_read``."""
        return self._records.filter(col("record").isNull())

    def raw(self, dataset: Dataset) -> DataFrame:
        if dataset.name not in self._parsed:
            records = self._records.filter(col("dataset") == dataset.name)
            parsed_df = parse_columns(records, dataset.columns, col("delivery_date"))
            self._parsed[dataset.name] = materialize(parsed_df.drop("_extra_fields"))
        return self._parsed[dataset.name]


def open_layers(spark: SparkSession, folder: str) -> Layers:
    """Open ``folder`` as a lake if it has a bronze zone, otherwise as CSV files or delivered tables."""
    lake = Lake.at(spark, folder)
    if lake.bronze.exists():
        return StoredLayers(spark, folder)
    if (lake.root / f"{TRANSACTIONS.name}.csv").exists():
        return CsvLayers(
            spark, folder, list_batch_files(lake.root, "", Period.of(spark).run_date)
        )
    return Layers(spark, folder)
