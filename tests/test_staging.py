"""Tests for full replacement of staging tables in the Spark catalog and an embedded database."""

from datetime import date, datetime, timezone

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.builders import agent
from tests.compare import assert_tables_equal, values
from walletlake.plans.silver.build import build_silver
from walletlake.runtime import create_small_dataframe
from walletlake.sources import catalog
from walletlake.sources.jdbc import (
    TableCounts,
    Database,
    get_configured_database,
    in_process_database,
)


@pytest.fixture
def database(spark):
    with in_process_database(spark) as db:
        db.create_schema("staging")
        yield db


def test_values_and_nulls_round_trip_for_all_types(spark, database):
    timestamp = datetime(2026, 1, 5, 1, 2, 3, 456789, timezone.utc)
    df = create_small_dataframe(
        spark,
        [(2**40, 0.1, True, timestamp, date(2026, 1, 5), "N'Dé\n" * 9000), (None,) * 6],
        "whole bigint, fraction double, flag boolean, at timestamp, day date, text string",
    )
    assert database.replace_table("staging", "kinds", df) == TableCounts(
        rows=2, nulls=6
    )
    assert_tables_equal(database.read("staging", "kinds"), df)


def test_batched_reload_replaces_existing_rows(spark, database):
    batched_db = Database(spark, database.url, batch_size=700, connections=2)
    batched_db.replace_table("staging", "numbers", spark.range(5))
    batched_db.replace_table("staging", "numbers", spark.range(10, 20_010))
    assert values(database.read("staging", "numbers"), "id") == list(range(10, 20_010))


def test_failed_load_preserves_existing_table(spark, database):
    database.replace_table("staging", "numbers", spark.range(3))
    failing_col = when(col("id") < 50, col("id")).otherwise(
        raise_error("stopped on purpose")
    )
    with pytest.raises((PySparkException, Py4JError), match="stopped on purpose"):
        database.replace_table(
            "staging",
            "numbers",
            spark.range(0, 99, 1, 1).select(failing_col.alias("id")),
        )
    assert values(database.read("staging", "numbers"), "id") == [0, 1, 2]


def test_duplicates_from_task_retry_are_not_published(spark, database, monkeypatch):
    original_count = Database.count
    df = spark.range(3)

    def count_after_task_retry(*args) -> TableCounts:
        monkeypatch.undo()
        df.write.jdbc(database.url, '"staging"."numbers__loading"', mode="append")
        return original_count(*args)

    monkeypatch.setattr(Database, "count", count_after_task_retry)
    database.replace_table("staging", "numbers", df)
    assert values(database.read("staging", "numbers"), "id") == [0, 1, 2]


def test_database_is_configured_from_session_conf(spark):
    session = spark.newSession()
    assert get_configured_database(session) is None
    # The URL and password are dummy values; no connection is opened.
    settings = {
        "url": "jdbc:postgresql://db.example/dw",
        "password": "made-up",
        "batch_size": "500",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.walletlake.jdbc.{name}", value)
    db = get_configured_database(session)
    assert (db.url, db.properties, db.batch_size) == (
        settings["url"],
        {"password": "made-up"},
        500,
    )
    assert "made-up" not in repr(db)
