"""Replace tables in a relational database over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

SETTINGS_PREFIX = "spark.walletlake.jdbc."

_MAX_ATTEMPTS = 3


class TableCounts(NamedTuple):
    """A table's row and null counts, as reported by the database."""

    rows: int
    nulls: int


def _quote_identifier(*names: str) -> str:
    return ".".join('"' + name.replace('"', '""') + '"' for name in names)


@dataclass(frozen=True)
class Database:
    """A database with transactional DDL, such as PostgreSQL.

    Executors insert over at most ``connections`` connections per table, ``batch_size`` rows at a
    time. Column types are mapped by Spark's JDBC dialect for the URL.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 10_000
    connections: int = 8

    def create_schema(self, schema: str) -> None:
        """Create the schema if it does not exist."""
        with self._transaction() as connection:
            if (schema,) not in _fetch_rows(
                connection.getMetaData().getSchemas(), "TABLE_SCHEM"
            ):
                connection.createStatement().execute(
                    f"CREATE SCHEMA {_quote_identifier(schema)}"
                )

    def replace_table(self, schema: str, table: str, df: DataFrame) -> TableCounts:
        """Load a staging table and swap it in, so that a failure leaves the existing table intact."""
        staging_table = f"{table}__loading"
        counts = self._fill(schema, staging_table, df)
        with self._transaction() as connection:
            existing_tables = connection.getMetaData().getTables(
                None, schema, table, None
            )
            statement = connection.createStatement()
            if (schema, table) in _fetch_rows(
                existing_tables, "TABLE_SCHEM", "TABLE_NAME"
            ):
                statement.execute(f"DROP TABLE {_quote_identifier(schema, table)}")
            is_derby = self.url.startswith("jdbc:derby:")
            rename_sql = (
                "RENAME TABLE {} TO {}" if is_derby else "ALTER TABLE {} RENAME TO {}"
            )
            statement.execute(
                rename_sql.format(
                    _quote_identifier(schema, staging_table), _quote_identifier(table)
                )
            )
        return counts

    def count(
        self, schema: str, table: str, columns: Sequence[str] = ()
    ) -> TableCounts:
        """Query the database for a table's row count and the total null count across ``columns``."""
        null_count_sql = " + ".join(
            f"CASE WHEN {_quote_identifier(name)} IS NULL THEN 1 ELSE 0 END"
            for name in columns
        )
        with self._transaction() as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT COUNT(*), SUM(CAST({null_count_sql or 0} AS BIGINT)) FROM {_quote_identifier(schema, table)}"
            )
            result_set.next()
            return TableCounts(result_set.getLong(1), result_set.getLong(2))

    def read(self, schema: str, table: str) -> DataFrame:
        """Read a small table over a single connection."""
        return self.spark.read.options(**self.properties).jdbc(
            self.url, _quote_identifier(schema, table)
        )

    def _fill(self, schema: str, table: str, df: DataFrame) -> TableCounts:
        """Overwrite the table with ``df`` and verify the row count.

        If an executor is lost just after a task commits, the task is retried and inserts duplicates.
        The resulting count mismatch triggers a full reload.
        """
        options = {
            **self.properties,
            "batchsize": self.batch_size,
            "numPartitions": self.connections,
        }
        expected_count = df.count()
        for _ in range(_MAX_ATTEMPTS):
            df.write.options(**options).jdbc(
                self.url, _quote_identifier(schema, table), mode="overwrite"
            )
            counts = self.count(schema, table, df.columns)
            if counts.rows == expected_count:
                return counts
        raise OSError(
            f"{schema}.{table} received {counts.rows} rows instead of {expected_count}"
        )

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        jvm = self.spark._jvm
        if "driver" in self.properties:
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self.properties["driver"])
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def _fetch_rows(result_set: JavaObject, *columns: str) -> set[tuple[str, ...]]:
    rows = set()
    while result_set.next():
        rows.add(tuple(result_set.getString(name) for name in columns))
    return rows


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database that the session's ``spark.walletlake.jdbc.*`` settings name, if any."""
    settings = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    if "url" not in settings:
        return None
    write_options = {
        name: int(settings.pop(name))
        for name in ("batch_size", "connections")
        if name in settings
    }
    return Database(spark, settings.pop("url"), settings, **write_options)


@contextmanager
def in_process_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database and drop it on exit.

    It needs no server but is visible only to this process, so it works only in local mode. Writes are
    limited to two connections because more would only add lock contention.
    """
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:walletlake{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url, connections=2)
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")
