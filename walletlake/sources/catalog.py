"""Publish stored tables in Spark's catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from walletlake.sources.folders import Folder
from walletlake.sources.tables import Table


def create_schema(name: str, location: Folder) -> None:
    """Create the schema if it does not exist."""
    statement = "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name) LOCATION :location"
    location.spark.sql(statement, {"name": name, "location": location.uri()})


def replace_table(name: str, df: DataFrame, storage: Table) -> None:
    """Write ``df`` to ``storage``, then point the external table ``name`` at the new location.

    The old data stays readable until the write is complete.
    """
    spark = df.sparkSession
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise FileExistsError(f"{name} exists and is not an external table")
    storage.replace(df)
    (location,) = storage.locations()
    sql_args = {"name": name, "location": location}
    if exists and spark.table(name).dtypes == df.dtypes:
        spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :location", sql_args)
        return
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", sql_args)
    spark.catalog.createTable(name, location, "parquet", df.schema)


def publish_view(
    name: str, table: Table, schema: StructType, partitions: Sequence[str] | None = None
) -> None:
    """Create or replace the persistent view ``name`` over the table's current files, in one statement."""
    column_types = {
        f"`{field.name}`": field.dataType.simpleString() for field in schema
    }
    if parts := table.parts(partitions):
        root = table.folder.uri()
        path_glob = f"{root}/{{{','.join(parts)}}}".replace("`", "``")
        base_path = root.replace("'", "\\'")
        values, source = (
            column_types,
            f"FROM parquet.`{path_glob}` WITH (basePath = '{base_path}')",
        )
    else:
        values, source = ["NULL"] * len(column_types), "WHERE false"
    select_list = ", ".join(
        f"CAST({value} AS {column_types[col]}) AS {col}"
        for value, col in zip(values, column_types)
    )
    table.folder.spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {select_list} {source}"
    )
