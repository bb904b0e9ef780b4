"""Tests that partition pruning keeps incremental runs and lookups from scanning unrelated history."""

from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame

from tests.builders import at, frame, transaction
from tests.compare import values
from walletlake.datasets import TRANSACTIONS
from walletlake.plans.gold import refresh
from walletlake.runtime import changed_settings, materialize, create_small_dataframe
from walletlake.streaming import alerts

SECONDS_PER_DAY = 24 * 3600
OTHER_DAYS = range(20, 60)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of rows its Parquet scans output before filtering."""
    with changed_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
        leaves = execution.executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.fixture
def watch(monkeypatch):
    """Spy on a module's function, recording the scanned row count of its first argument on each call."""

    def install_spy(module, name: str) -> list[int]:
        scanned_row_counts = []
        original_func = getattr(module, name)

        def spy(df: DataFrame, *args):
            scanned_row_counts.append(count_scanned_rows(df))
            return original_func(df, *args)

        monkeypatch.setattr(module, name, spy)
        return scanned_row_counts

    return install_spy


def test_velocity_alerts_scan_only_dates_near_batch(spark, lake, watch):
    job = alerts.VelocityAlerts(lake)
    history = [
        transaction(f"H{day}", initiated_at=at(day * SECONDS_PER_DAY))
        for day in (0, *OTHER_DAYS)
    ]
    job.apply(frame(spark, TRANSACTIONS, history), "history")
    scanned_row_counts = watch(alerts, "balanced_join")
    job.apply(frame(spark, TRANSACTIONS, [transaction("late")]), "late")
    assert scanned_row_counts == [2]


def test_refresh_reads_wide_rows_only_from_matching_partitions(spark):
    dates_by_id = {f"T{day}": date(2026, 1, 1) + timedelta(day) for day in OTHER_DAYS}
    rows = [
        transaction(txn_id, delivery_date=day) for txn_id, day in dates_by_id.items()
    ]
    stored_df = materialize(
        frame(spark, TRANSACTIONS, rows), partition_by=["delivery_date"]
    )
    matched_df = refresh._lookup_rows_by_id(
        stored_df,
        create_small_dataframe(spark, [("T30",)], "transaction_id string"),
        "delivery_date",
    )
    assert values(matched_df, "delivery_date") == [dates_by_id["T30"]]
    assert count_scanned_rows(matched_df) == 1
