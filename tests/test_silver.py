"""Tests that cleaning keeps the latest version of each record and never silently drops rows."""

from datetime import date

import pytest

from tests.builders import (
    agent,
    at,
    customer,
    frame,
    operator,
    make_msisdn,
    registry,
    transaction,
    write_tables,
)
from tests.compare import assert_tables_equal, values_by_key, values
from tests.conditions import collect_with_shuffle_loss, stopped_before_commit
from walletlake.datasets import AGENTS, CUSTOMERS, FX_RATES, OPERATORS, TRANSACTIONS
from walletlake.plans.lake import Lake
from walletlake.plans.layers import Layers
from walletlake.plans.periods import RUN_DATE
from walletlake.plans.silver import incremental
from walletlake.plans.silver.build import (
    build_silver,
    clean,
    read_cleaned,
    read_quarantine,
    read_silver,
    reconcile_row_counts,
)
from walletlake.plans.silver.cleaning import deduplicate_records
from walletlake.runtime import changed_settings

LATER_DATE = date(2026, 2, 1)
TRANSACTION_ROWS = [
    transaction(
        "valid",
        agent_id="A1",
        sender_msisdn="00" + make_msisdn(1)[1:],
        receiver_msisdn="no number",
    ),
    transaction("corrected", amount="500", delivery_date=LATER_DATE),
    transaction("corrected", amount="999", initiated_at=at(1)),
    transaction("redelivered", amount="1"),
    transaction("redelivered", amount="2", delivery_date=LATER_DATE),
    transaction("at limit", amount="1e3"),
    transaction("nothing to compare", amount="n.a.", sender_msisdn=None),
    transaction("unknown operator", amount="5000", operator_code="op"),
    transaction("spoilt"),
    transaction("spoilt", amount="-0.01", initiated_at=at(1)),
    transaction("too much", amount="1000.01"),
    transaction("orphan", agent_id="a1"),
    transaction("several", amount="-1", agent_id="A9", sender_msisdn=""),
    transaction(None),
    transaction(None),
]
CUSTOMER_ROWS = [
    customer("oldest", birth_date="1920-01-01", msisdn=make_msisdn(5)[1:]),
    customer("newborn", birth_date=str(RUN_DATE)),
    customer("ancient", birth_date="1919-12-31"),
    customer("unborn", birth_date="9999-12-31"),
    customer("garbled"),
    customer("garbled", birth_date="0000-00-00", registration_date="2025-04-01"),
    customer(None, birth_date=None),
]


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory) -> Layers:
    rates = [
        {"exchange_rate": rate, "delivery_date": LATER_DATE}
        for rate in ("0.5", ".50", None, "n.a.")
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("delivered"),
        wallet_transactions=TRANSACTION_ROWS,
        wallet_customers=CUSTOMER_ROWS,
        wallet_agents=[
            agent(latitude="1.5"),
            agent(onboarding_date="2025-06-01"),
            agent(None),
        ],
        wallet_operators=[
            operator(transaction_limit_daily="10"),
            operator(delivery_date=LATER_DATE),
        ],
        fx_rates=rates,
    )
    return Layers(spark, data_dir)


@pytest.fixture(scope="module")
def cleaned(spark, delivered) -> Lake:
    lake = Lake.scratch(spark)
    build_silver(lake, delivered.raw, RUN_DATE)
    return lake


def test_keeps_latest_version_of_valid_transactions(cleaned):
    silver_df = read_silver(cleaned, TRANSACTIONS)
    assert values_by_key(silver_df, "transaction_id", "amount") == {
        "valid": 100,
        "corrected": 999,
        "redelivered": 2,
        "at limit": 1000,
        "nothing to compare": None,
        "unknown operator": 5000,
    }
    assert values_by_key(silver_df, "transaction_id", "sender_msisdn")[
        "valid"
    ] == make_msisdn(1)


def test_rejected_transactions_list_every_reason_in_order(cleaned):
    assert values(
        read_quarantine(cleaned, TRANSACTIONS), "transaction_id", "_rejection_reasons"
    ) == [
        ("orphan", ["AGENT_ID_ORPHELIN"]),
        (
            "several",
            ["MONTANT_NEGATIF", "AGENT_ID_ORPHELIN", "MSISDN_EMETTEUR_INVALIDE"],
        ),
        ("spoilt", ["MONTANT_NEGATIF"]),
        ("too much", ["MONTANT_HORS_PLAFOND"]),
        (None, ["CLE_NULLE"]),
        (None, ["CLE_NULLE"]),
    ]


def test_quarantines_customers_with_invalid_birth_date(cleaned):
    accepted = values_by_key(read_silver(cleaned, CUSTOMERS), "customer_id", "msisdn")
    assert accepted == {"oldest": make_msisdn(5), "newborn": make_msisdn(1)}
    assert values_by_key(
        read_quarantine(cleaned, CUSTOMERS), "customer_id", "_rejection_reasons"
    ) == {
        "ancient": ["DATE_NAISSANCE_TROP_ANCIENNE"],
        "unborn": ["DATE_NAISSANCE_FUTURE"],
        "garbled": ["DATE_NAISSANCE_INVALIDE"],
        None: ["DATE_NAISSANCE_INVALIDE", "CLE_NULLE"],
    }


def test_agents_operators_and_rates_are_deduplicated_but_not_validated(cleaned):
    assert values(read_silver(cleaned, AGENTS), "onboarding_date", "latitude") == [
        (date(2025, 6, 1), None)
    ]
    assert values(read_silver(cleaned, OPERATORS), "transaction_limit_daily") == [1000]
    assert values(read_silver(cleaned, FX_RATES), "exchange_rate") == [0.5, None]


def test_row_counts_reconcile_after_rerun(cleaned, delivered):
    build_silver(cleaned, delivered.raw, RUN_DATE)
    reconciliation_df = reconcile_row_counts(cleaned, delivered.raw)
    assert values(reconciliation_df, *reconciliation_df.columns) == [
        ("agents", 3, 1, 1, 1),
        ("customers", 7, 2, 4, 1),
        ("fx_rates", 4, 2, 0, 2),
        ("operators", 2, 1, 0, 1),
        ("transactions", 15, 6, 6, 3),
    ]


def test_null_key_rows_are_preserved_on_task_retry(spark, as_if_large):
    raw_df = frame(
        spark, AGENTS, [agent(None, city=str(index % 50)) for index in range(200)]
    )
    cities = collect_with_shuffle_loss(
        deduplicate_records(raw_df, AGENTS).select("city", "rows_seen")
    )
    assert sorted(cities) == sorted((str(index % 50), 1) for index in range(200))


def test_incremental_merge_matches_rebuild_after_failure_and_rerun(
    spark, lake, awkward_tables
):
    layers = Layers(spark, awkward_tables)
    table = lake.cleaned(TRANSACTIONS)
    raw_df = layers.raw(TRANSACTIONS)
    ref_data = layers.registry()
    incremental.merge_by_month(
        lake, raw_df.filter("delivery_date < '2026-02-01'"), ref_data
    )
    with stopped_before_commit(table.folder):
        incremental.merge_by_month(lake, raw_df, ref_data)
    incremental.merge_by_month(lake, raw_df, ref_data)
    incremental.merge_by_month(lake, raw_df, ref_data)
    assert table.version() == 3
    rebuilt_df = clean(layers.raw, TRANSACTIONS, RUN_DATE)
    assert_tables_equal(
        read_cleaned(lake, TRANSACTIONS).select(rebuilt_df.columns), rebuilt_df
    )


def test_merge_after_rebuild_does_not_rewrite_existing_files(spark, lake, delivered):
    build_silver(lake, delivered.raw, RUN_DATE, [TRANSACTIONS])
    before_df = read_silver(lake, TRANSACTIONS)
    batch_df = frame(
        spark, TRANSACTIONS, [transaction("new", delivery_date=date(2026, 3, 4))]
    )
    incremental.merge_increment(lake, batch_df, delivered.registry())
    after_df = read_silver(lake, TRANSACTIONS)
    assert (
        set(before_df.inputFiles()) < set(after_df.inputFiles())
        and after_df.count() == before_df.count() + 1
    )


def test_merge_rewrites_only_files_whose_latest_values_changed(spark, lake):
    table = lake.cleaned(TRANSACTIONS)
    ref_data = registry(spark)

    def merge_and_get_written_ids(*rows: dict) -> list[str]:
        old_files = set(table.read().inputFiles())
        incremental.merge_increment(lake, frame(spark, TRANSACTIONS, rows), ref_data)
        new_files = set(table.read(["silver", "quarantine"]).inputFiles()) - old_files
        return (
            values(spark.read.parquet(*new_files), "transaction_id")
            if new_files
            else []
        )

    initial_df = frame(spark, TRANSACTIONS, [transaction(txn_id) for txn_id in "abc"])
    with changed_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        incremental.merge_increment(lake, initial_df, ref_data)
    duplicate = transaction("a", delivery_date=LATER_DATE)
    stale = transaction("b", initiated_at=at(-1))
    assert merge_and_get_written_ids(duplicate, stale) == []
    assert (
        merge_and_get_written_ids(
            transaction("a", amount="1", delivery_date=date(2026, 1, 20))
        )
        == []
    )
    assert merge_and_get_written_ids(
        transaction("b", initiated_at=at(1), amount="7")
    ) == ["b"]
    assert values(
        read_cleaned(lake, TRANSACTIONS), "transaction_id", "amount", "rows_seen"
    ) == [
        ("a", 100, 3),
        ("b", 7, 3),
        ("c", 100, 1),
    ]
    assert (
        values_by_key(
            read_cleaned(lake, TRANSACTIONS), "transaction_id", "delivery_date"
        )["a"]
        == LATER_DATE
    )
    (replaced_path,) = table.unused_folders()
    assert values(spark.read.parquet(replaced_path), "transaction_id") == ["b"]


def test_quarantine_replay_releases_rows_rejected_only_for_late_arriving_agent(
    spark, lake
):
    rows = [
        transaction("in time", agent_id="A1"),
        transaction("waiting", agent_id="A2"),
        transaction("also negative", agent_id="A2", amount="-1"),
        transaction("orphan", agent_id="A3"),
    ]
    ref_data = registry(spark, agent("A1"), agent("A2", delivery_date=LATER_DATE))
    incremental.store_validated_as_of_delivery(
        lake, frame(spark, TRANSACTIONS, rows), ref_data
    )
    assert values(read_silver(lake, TRANSACTIONS), "transaction_id") == ["in time"]

    first_replay = values(
        incremental.replay_quarantine(lake, ref_data),
        "transaction_id",
        "outcome",
        "days_held",
    )
    assert first_replay == [
        ("also negative", "REJECTED", None),
        ("orphan", "ORPHAN", None),
        ("waiting", "RELEASED", 30),
    ]
    assert values(incremental.replay_quarantine(lake, ref_data), "outcome") == [
        "ORPHAN"
    ]
    assert values(read_silver(lake, TRANSACTIONS), "transaction_id") == [
        "in time",
        "waiting",
    ]
    assert values_by_key(
        read_quarantine(lake, TRANSACTIONS), "transaction_id", "_rejection_reasons"
    ) == {
        "also negative": ["MONTANT_NEGATIF"],
        "orphan": ["AGENT_ID_ORPHELIN"],
    }
