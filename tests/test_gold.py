"""Tests for SCD Type 2 customer history, the star schema and incremental fact table refreshes."""

from datetime import date, datetime, timezone
from hashlib import md5

import pytest
from pyspark.errors import AnalysisException

from tests.builders import (
    agent,
    make_silver_df,
    customer,
    frame,
    operator,
    make_msisdn,
    registry,
    transaction,
)
from tests.compare import assert_tables_equal, records, values
from tests.conditions import stopped_before_commit
from walletlake.datasets import AGENTS, CUSTOMERS, OPERATORS, TRANSACTIONS
from walletlake.plans.gold import build, refresh, snapshot, star
from walletlake.plans.lake import Lake
from walletlake.plans.periods import RUN_DATE

JANUARY, FEBRUARY, MARCH = (datetime(2026, month, 1) for month in (1, 2, 3))
EXTRACTS = {
    JANUARY: [
        customer("promoted"),
        customer("renamed", msisdn=make_msisdn(2), first_name="Ela"),
        customer("vanished", msisdn=make_msisdn(3)),
    ],
    FEBRUARY: [
        customer("promoted", kyc_level="LEVEL_2"),
        customer(
            "renamed", msisdn=make_msisdn(2), first_name="Bo", account_balance="1e1"
        ),
        customer("joined", msisdn=make_msisdn(3)),
    ],
    MARCH: [
        customer("promoted", kyc_level=None),
        customer("renamed", birth_date=None, kyc_level="LEVEL_3"),
    ],
}
TRANSACTION_ROWS = [
    transaction("too early", initiated_at="2025-12-31 23:59:59.999999"),
    transaction(
        "last instant", initiated_at="2026-01-31 23:59:59.999999", agent_id="A2"
    ),
    transaction("first instant", initiated_at="2026-02-01", operator_code="op"),
    transaction(
        "shared number", initiated_at="2026-02-02", sender_msisdn=make_msisdn(3)
    ),
    transaction("no time", initiated_at=None),
    transaction("off the calendar", initiated_at="2036-01-01"),
]


def extracts(spark, *run_times: datetime):
    rows = [
        {**row, "delivery_date": run_time.date()}
        for run_time in run_times
        for row in EXTRACTS[run_time]
    ]
    return frame(spark, CUSTOMERS, rows)


@pytest.fixture(scope="module")
def built(spark) -> Lake:
    lake = Lake.scratch(spark)
    snapshot.snapshot_extracts(lake, extracts(spark, *EXTRACTS), RUN_DATE)
    staging_rows = {
        TRANSACTIONS: TRANSACTION_ROWS,
        AGENTS: [agent("A2"), agent("A10")],
        OPERATORS: [operator()],
    }
    build.build_star(
        lake,
        {
            dataset: make_silver_df(spark, dataset, rows)
            for dataset, rows in staging_rows.items()
        },
    )
    return lake


def test_only_tracked_column_changes_create_new_version(built):
    versions_df = built.gold("dim_customer").read()
    assert values(
        versions_df,
        "customer_key",
        "customer_id",
        "first_name",
        "valid_from",
        "valid_to",
    ) == [
        (1, "joined", None, FEBRUARY, None),
        (2, "promoted", None, JANUARY, FEBRUARY),
        (3, "promoted", None, FEBRUARY, MARCH),
        (4, "promoted", None, MARCH, None),
        (5, "renamed", "Ela", JANUARY, None),
        (6, "vanished", None, JANUARY, None),
    ]
    assert values(versions_df.filter("is_current"), "customer_key") == [1, 4, 5, 6]


def test_scd_id_hashes_customer_id_and_valid_from(built):
    new_customer_df = snapshot.read_snapshot(built).filter("customer_id = 'joined'")
    assert values(new_customer_df, "scd_id") == [
        md5(b"joined|2026-02-01 00:00:00").hexdigest()
    ]


def test_incremental_snapshots_match_full_build_after_interruption_and_rerun(
    spark, lake, built
):
    snapshot.snapshot_extracts(lake, extracts(spark, JANUARY), RUN_DATE)
    with stopped_before_commit(lake.snapshot().folder):
        snapshot.snapshot_extracts(lake, extracts(spark, FEBRUARY), RUN_DATE)
    assert values(snapshot.read_snapshot(lake), "valid_to") == [None] * 3
    for run_time in (FEBRUARY, FEBRUARY, MARCH, JANUARY):
        snapshot.snapshot_extracts(lake, extracts(spark, run_time), RUN_DATE)
    assert lake.snapshot().version() == 3
    assert_tables_equal(snapshot.read_snapshot(lake), snapshot.read_snapshot(built))


def test_rejects_extract_older_than_last_run(spark, built):
    backdated_df = frame(spark, CUSTOMERS, [customer(delivery_date=date(2026, 1, 15))])
    with pytest.raises(ValueError, match="older than the last run"):
        snapshot.snapshot_extracts(built, backdated_df, RUN_DATE)


def test_fact_joins_dimension_versions_valid_at_transaction_time(built):
    fact_df = built.gold(build.FACT).read()
    assert values(
        fact_df, "transaction_id", "customer_key", "agent_key", "operator_key"
    ) == [
        ("first instant", 3, None, None),
        ("last instant", 2, 2, 1),
        ("no time", None, None, 1),
        ("off the calendar", 4, None, 1),
        ("shared number", 1, None, 1),
        ("shared number", 6, None, 1),
        ("too early", None, None, 1),
    ]


def test_all_data_tests_run_even_when_some_fail(built):
    report_df = build.run_tests(built)
    assert report_df.count() == 20
    assert values(
        report_df.filter("status = 'fail'"), "column_name", "test_kind", "failures"
    ) == [
        ("transaction_date", "not_null", 1),
        ("transaction_date", "relationships", 1),
        ("transaction_id", "unique", 1),
    ]


def test_failed_fact_build_does_not_publish_dimensions(spark, built):
    agent_table = built.gold("dim_agent")
    missing_amount_df = make_silver_df(spark, TRANSACTIONS, TRANSACTION_ROWS).drop(
        "amount"
    )
    staging_rows = {AGENTS: [agent("A0")], OPERATORS: [operator()]}
    staging_dfs = {
        dataset: make_silver_df(spark, dataset, rows)
        for dataset, rows in staging_rows.items()
    }
    with pytest.raises(AnalysisException):
        build.build_star(built, {**staging_dfs, TRANSACTIONS: missing_amount_df})
    assert agent_table.unused_folders()
    assert values(agent_table.read(), "agent_key", "agent_id") == [
        (1, "A10"),
        (2, "A2"),
    ]


def test_date_dimension_starts_weeks_on_monday_and_pads_names(spark):
    days = records(star.date_dimension(spark, date(2026, 5, 31), date(2026, 6, 1)))
    assert [tuple(day.values()) for day in days] == [
        (date(2026, 5, 31), 2026, 2, 5, "May      ", 31, 7, "Sunday   ", True),
        (date(2026, 6, 1), 2026, 2, 6, "June     ", 1, 1, "Monday   ", False),
    ]


def test_refresh_rewrites_only_changed_partitions(spark, lake, built):
    watermark = date(2026, 1, 10)
    late_delivery = {"delivery_date": date(2026, 1, 11)}
    rows = [
        transaction("resent", initiated_at="2026-01-01"),
        transaction("moved", initiated_at="2026-01-02"),
        transaction("spoilt", initiated_at="2026-01-03"),
        transaction("resent", initiated_at="2026-01-01", **late_delivery),
        transaction("moved", initiated_at="2026-01-03", **late_delivery),
        transaction("spoilt", initiated_at="2026-01-03", amount="-1", **late_delivery),
        transaction("untimed", initiated_at=None, **late_delivery),
    ]
    raw_df = frame(spark, TRANSACTIONS, rows)
    fact_table = lake.fact_by_day()
    lookups = registry(spark), star.Dimensions.stored(built)
    refresh.load_fact(lake, raw_df.filter(raw_df.delivery_date <= watermark), *lookups)
    unchanged_partition = fact_table.locations()[0]
    with stopped_before_commit(fact_table.folder):
        refresh.refresh_fact(lake, raw_df, watermark, *lookups)

    report_df = refresh.refresh_fact(lake, raw_df, watermark, *lookups)
    assert values(report_df, *report_df.columns) == [
        (date(2026, 1, 1), 1, 1, 0, 0),
        (date(2026, 1, 2), 1, 0, 0, 1),
        (date(2026, 1, 3), 1, 1, 1, 1),
        (None, 0, 1, 1, 0),
    ]
    assert unchanged_partition in fact_table.locations()
    refresh.refresh_fact(lake, raw_df, watermark, *lookups)
    assert fact_table.version() == 2


def test_rejects_late_rows_for_already_processed_extract(spark, built):
    late_df = frame(
        spark, CUSTOMERS, [customer("straggler", delivery_date=MARCH.date())]
    )
    with pytest.raises(ValueError, match="come in parts"):
        snapshot.snapshot_extracts(built, late_df, RUN_DATE)


def test_rerun_at_same_timestamp_with_changed_customers_revises_snapshot(spark, lake):
    def take_snapshot(run_time: datetime, *rows: dict) -> None:
        customers_df = make_silver_df(spark, CUSTOMERS, rows)
        snapshot.snapshot_customers(
            lake, customers_df, run_time.replace(tzinfo=timezone.utc)
        )

    take_snapshot(JANUARY, customer("undone"))
    take_snapshot(FEBRUARY, customer("undone", kyc_level="LEVEL_2"), customer("early"))
    for _ in range(2):
        take_snapshot(FEBRUARY, customer("undone"), customer("late"))
    assert lake.snapshot().version() == 3
    assert values(
        snapshot.read_snapshot(lake), "customer_id", "valid_from", "valid_to"
    ) == [
        ("early", FEBRUARY, None),
        ("late", FEBRUARY, None),
        ("undone", JANUARY, None),
    ]
