"""Tests that streaming jobs produce the same tables regardless of arrival order or failure point."""

import uuid
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    SCHEMAS,
    at,
    frame,
    make_msisdn,
    registry,
    transaction,
    transfer,
)
from tests.compare import assert_tables_equal, run_spec, values
from tests.conditions import stopped_before_commit
from walletlake.datasets import TRANSACTIONS
from walletlake.plans.lake import Lake
from walletlake.plans.layers import Layers
from walletlake.plans.periods import RUN_DATE
from walletlake.plans.silver.build import build_silver, read_cleaned
from walletlake.plans.silver.incremental import merge_increment
from walletlake.sources.folders import Folder
from walletlake.streaming.alerts import MirrorAlerts, VelocityAlerts
from walletlake.streaming.jobs import StreamJob
from walletlake.streaming.volume import HourlyVolume
from walletlake.streaming.warehouse import CustomerHistory, FactEnrichment, SilverUpsert

SECONDS_TO_MIDNIGHT = 14 * 3600


def deliver_and_process(job: StreamJob, *rows: dict) -> None:
    """Write raw transactions, if any, to one input file and run the job on all available data."""
    input_dir = Path(job.folder.path, "inbox")
    input_dir.mkdir(parents=True, exist_ok=True)
    if rows:
        table = pa.Table.from_pylist(list(rows), SCHEMAS[TRANSACTIONS.table])
        pq.write_table(table, input_dir / f"{uuid.uuid4().hex}.parquet")
    job.start(Folder(job.lake.spark, str(input_dir))).awaitTermination()


def test_only_newer_version_moves_transaction_between_silver_and_quarantine(
    spark, lake
):
    job = SilverUpsert(lake, registry(spark))
    table = lake.cleaned(TRANSACTIONS)
    deliver_and_process(
        job,
        transaction("spoilt"),
        transaction("mended", amount="-1"),
        transaction("kept"),
    )
    with stopped_before_commit(table.folder):
        deliver_and_process(
            job,
            transaction("spoilt", initiated_at=at(1), amount="-1"),
            transaction("mended", initiated_at=at(1)),
            transaction(
                "kept", initiated_at=at(-1), amount="-1", delivery_date=date(2026, 3, 1)
            ),
            transaction(None),
        )
    deliver_and_process(job)
    assert values(
        read_cleaned(lake, TRANSACTIONS), "transaction_id", "layer", "rows_seen"
    ) == [
        ("kept", "silver", 2),
        ("mended", "silver", 2),
        ("spoilt", "quarantine", 2),
        (None, "quarantine", 1),
    ]


def test_batches_from_new_checkpoint_are_not_skipped_as_replays(spark, lake):
    job = SilverUpsert(lake, registry(spark))
    deliver_and_process(job, transaction("first"))
    job.folder = lake.stream("started afresh")
    deliver_and_process(job, transaction("second"))
    assert values(lake.cleaned(TRANSACTIONS).read(), "transaction_id") == [
        "first",
        "second",
    ]


def test_customer_history_rejects_byte_limit_that_could_split_extracts(lake):
    with pytest.raises(ValueError, match="split an extract"):
        CustomerHistory(lake, RUN_DATE).start(lake.root / "inbox", most_bytes=1)


def test_silver_rows_are_enriched_exactly_once_after_failure(
    spark, lake, awkward_tables
):
    layers = Layers(spark, awkward_tables)
    build_silver(lake, layers.raw, RUN_DATE, [TRANSACTIONS])
    job = FactEnrichment(lake, layers.dimensions())
    silver_dir = lake.cleaned(TRANSACTIONS).folder
    with stopped_before_commit(job.enriched.folder):
        job.start(silver_dir).awaitTermination()
    for _ in range(2):
        job.start(silver_dir).awaitTermination()
    expected = run_spec(awkward_tables, "stream_fact_enrichment")
    assert_tables_equal(job.enriched.read(), expected)

    build_silver(lake, layers.raw, RUN_DATE, [TRANSACTIONS])
    with stopped_before_commit(silver_dir):
        merge_increment(
            lake,
            frame(spark, TRANSACTIONS, [transaction("abandoned")]),
            registry(spark),
        )
    upsert_rows = [transaction("upserted"), transaction("rejected", amount="-1")]
    merge_increment(lake, frame(spark, TRANSACTIONS, upsert_rows), registry(spark))
    job.start(silver_dir).awaitTermination()
    assert_tables_equal(
        job.enriched.read().filter("transaction_id != 'upserted'"), expected
    )
    assert "upserted" in values(job.enriched.read(), "transaction_id")


@pytest.mark.parametrize("stopped_at", ["events", "raised"])
def test_late_event_triggers_velocity_alert_across_midnight(lake, stopped_at):
    job = VelocityAlerts(lake)
    late_event, *events = [
        transfer(f"T{n}", 1, 2, SECONDS_TO_MIDNIGHT - 300 + 25 * n) for n in range(25)
    ]
    deliver_and_process(job, *events, *events)
    assert job.result().isEmpty()
    with stopped_before_commit(job.folder / stopped_at):
        deliver_and_process(
            job, {**late_event, "sender_msisdn": make_msisdn(1)[1:]}, events[0]
        )
    deliver_and_process(job)
    expected_alert = (
        make_msisdn(1),
        date(2026, 1, 2),
        datetime(2026, 1, 2, 0, 5),
        1,
        25,
    )
    assert values(job.result(), *job.keys, *job.best) == [expected_alert]


def test_mirror_pair_across_batches_and_days_raises_one_alert(lake):
    job = MirrorAlerts(lake)
    start = SECONDS_TO_MIDNIGHT - 30
    deliver_and_process(
        job,
        transfer("back", 2, 1, start + 60),
        transfer("too slow", 2, 1, start + 60.000001),
    )
    with stopped_before_commit(job.alerts.folder):
        deliver_and_process(job, transfer("out", 1, 2, start, amount="1e2"))
    deliver_and_process(job)
    assert values(job.result(), *job.keys, "delta_seconds") == [("back", "out", 60.0)]
    alert_locations = set(job.alerts.locations())
    deliver_and_process(
        job, transfer("back", 2, 1, start + 5), transfer("out", 1, 2, start)
    )
    assert (
        alert_locations <= set(job.alerts.locations())
        and job.alerts.read().count() == 1
    )
    assert values(job.result(), *job.keys, "delta_seconds") == [("back", "out", 5.0)]


@pytest.mark.parametrize("stopped_at", ["totals", "untimed", "seen"])
def test_hourly_volume_counts_each_record_once_by_event_time(lake, stopped_at):
    job = HourlyVolume(lake)
    rows = [
        transaction("T1"),
        transaction("T2", initiated_at=at(3600)),
        transaction("T3", initiated_at=""),
    ]
    redelivered_rows = [{**row, "delivery_date": date(2026, 3, 1)} for row in rows]
    new_rows = [
        transaction("T1", transaction_status="FAILED"),
        transaction("T4", initiated_at=None),
    ]
    deliver_and_process(job, *rows)
    with stopped_before_commit(job.folder / stopped_at):
        deliver_and_process(job, *redelivered_rows, *new_rows, *new_rows)
    deliver_and_process(job)
    assert values(
        job.totals.read(),
        "hour_start",
        "record_count",
        "failed_records",
        "success_amount",
    ) == [
        (datetime(2026, 1, 1, 10), 2, 1, 100.0),
        (datetime(2026, 1, 1, 11), 1, 0, 100.0),
    ]
    assert values(job.untimed.read(), "transaction_id") == ["T3", "T4"]


def test_batch_cleans_up_scratch_files(spark, tmp_path, monkeypatch):
    scratch_dir = tmp_path / "scratch"
    original_get = spark.conf.get

    def fake_conf_get(key: str, *default):
        return (
            str(scratch_dir)
            if key == "spark.checkpoint.dir"
            else original_get(key, *default)
        )

    monkeypatch.setattr(type(spark.conf), "get", staticmethod(fake_conf_get))
    deliver_and_process(
        MirrorAlerts(Lake.at(spark, str(tmp_path / "lake"))), transfer("out", 1, 2)
    )
    assert list(scratch_dir.iterdir()) == []
