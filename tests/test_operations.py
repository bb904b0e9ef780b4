"""Tests for warehouse operations: incremental loads, rollbacks, catalog publishing and landing file profiling."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq

from tests import plain_csv
from tests.builders import (
    to_csv_bytes,
    customer,
    landing_file,
    make_msisdn,
    transaction,
    write_tables,
)
from tests.compare import values_by_key, run_spec, values
from tests.test_warehouse import group_records_by_table
from walletlake.cli import main
from walletlake.datasets import CUSTOMERS, TRANSACTIONS
from walletlake.plans import publishing, warehouse
from walletlake.plans.periods import END_SETTING, START_SETTING, Period
from walletlake.plans.profiling.landing import landing_profile
from walletlake.runtime import changed_settings


def make_delivery(
    batch_number: int, delivery_date: date, customers: list, transactions: list
) -> list[dict]:
    rows_by_dataset = {CUSTOMERS: customers, TRANSACTIONS: transactions}
    batch_metadata = {"batch_id": f"B{batch_number}", "delivery_date": delivery_date}
    return [
        landing_file(
            10 * batch_number + index,
            to_csv_bytes(dataset, rows),
            dataset.name,
            **batch_metadata,
        )
        for index, (dataset, rows) in enumerate(rows_by_dataset.items())
    ]


def test_monthly_loads_accumulate_history(spark, tmp_path):
    january_rows = [
        transaction("T1"),
        transaction("T2", amount="-1"),
        transaction("T3", sender_msisdn=make_msisdn(9)),
    ]
    files = [
        *make_delivery(1, date(2026, 1, 5), [customer()], january_rows),
        *make_delivery(
            2,
            date(2026, 2, 5),
            [customer(kyc_level="LEVEL_2")],
            [transaction("T4", initiated_at="")],
        ),
        landing_file(99, None, delivery_date=date(2026, 2, 6)),
    ]
    history_df = warehouse.warehouse_load_history(
        spark, write_tables(tmp_path, landing_files=files)
    )
    assert values(history_df, *history_df.columns) == [
        (date(2026, 1, 1), 2, 0, 2, 1, 1, 0, 2, 1, 0),
        (date(2026, 2, 1), 2, 1, 3, 1, 2, 1, 3, 2, 1),
    ]


def test_rollback_matches_rebuild_from_remaining_batches(
    spark, sample_tables, tmp_path
):
    parsed_files = plain_csv.read_landing_files(sample_tables)
    failed_batch_ids = {
        file["batch_id"] for file, parse_result in parsed_files if parse_result.failure
    }
    retained_tables, rolled_back_tables = (
        group_records_by_table(
            [
                entry
                for entry in parsed_files
                if (entry[0]["batch_id"] in failed_batch_ids) == is_failed
            ]
        )
        for is_failed in (False, True)
    )
    expected = run_spec(
        write_tables(tmp_path, **retained_tables), "silver_incremental_merge"
    )
    report_df = warehouse.batch_rollback(spark, sample_tables)
    remaining_df = report_df.dropna(subset="layer_after")
    columns = ("transaction_id", "initiated_at", "amount")
    assert values(remaining_df, *columns, "layer_after") == values(
        expected, *columns, "layer"
    )
    rolled_back_counts = Counter(
        row["transaction_id"]
        for row in rolled_back_tables[TRANSACTIONS.table]
        if row["transaction_id"]
    )
    assert (
        rolled_back_counts
        and +Counter(values_by_key(report_df, "transaction_id", "withdrawn_rows"))
        == rolled_back_counts
    )


def test_catalog_exposes_only_latest_build(spark, awkward_tables):
    report_df = publishing.warehouse_catalog(spark, awkward_tables)
    row_counts = {
        (layer, name): counts
        for layer, name, *counts in values(report_df, *report_df.columns)
    }
    assert (
        len(row_counts) == 19
        and row_counts["silver", "transactions"]
        == row_counts["staging", "stg_transactions"]
    )
    for layer, name in [
        ("silver", "transactions"),
        ("quarantine", "transactions"),
        ("gold", "dim_customer"),
    ]:
        count_before, count_after = row_counts[layer, name]
        expected = run_spec(
            awkward_tables, name if layer == "gold" else f"{layer}_{name}"
        )
        assert count_before <= count_after == expected.num_rows


def test_landing_profile_matches_profile_of_parsed_records(
    spark, sample_tables, tmp_path
):
    parsed_files = plain_csv.read_landing_files(sample_tables)
    tables = group_records_by_table(parsed_files)
    profile = {
        (row.section, row.item): row.found
        for row in landing_profile(spark, sample_tables).collect()
    }
    rows = tables[TRANSACTIONS.table]
    assert len(profile) == 69 and profile["records", "transactions"] == len(rows)
    assert profile["nulls", "transactions.agent_id"] == sum(
        row["agent_id"] is None for row in rows
    )
    failure_counts = Counter(
        file["dataset"] for file, parse_result in parsed_files if parse_result.failure
    )
    assert all(
        profile["failed_files", dataset] == count
        for dataset, count in failure_counts.items()
    )
    anomalies = values_by_key(
        run_spec(write_tables(tmp_path, **tables), "profile_report"), "anomaly", "found"
    )
    for name in ("bad_amounts", "mirror_pairs", "orphan_agents"):
        assert abs(profile["anomaly", name] - anomalies[name]) < 1e-9


def test_query_command_accepts_csv_directory_and_run_date(spark, tmp_path):
    (tmp_path / "transactions.csv").write_bytes(
        to_csv_bytes(TRANSACTIONS, [transaction()])
    )
    (tmp_path / "customers.csv").write_bytes(
        to_csv_bytes(CUSTOMERS, [customer(birth_date="2020-01-01")])
    )
    options = ["--run-date", "2019-12-31", "--output", str(tmp_path / "report")]
    assert main(["query", str(tmp_path), "profile_report", *options], spark) == 0
    assert (
        values_by_key(pq.read_table(tmp_path / "report"), "anomaly", "found")[
            "bad_birth_dates"
        ]
        == 100
    )


def test_period_is_read_from_spark_config(spark):
    assert Period.of(spark) == Period() and Period().calendar == (
        date(2025, 12, 25),
        date(2026, 4, 5),
    )
    with changed_settings(
        spark, {START_SETTING: "2027-12-01", END_SETTING: "2028-02-29"}
    ):
        period = Period.of(spark)
    assert period.run_date == date(2028, 3, 1)
    assert period.month_ends == [
        date(2027, 12, 31),
        date(2028, 1, 31),
        date(2028, 2, 29),
    ]


def test_ingest_command_prints_every_failed_file(spark, lake, tmp_path, capsys):
    files = [landing_file(index, None, batch_id=f"B{index}") for index in range(130)]
    landing_path = (
        f"{write_tables(tmp_path / 'in', landing_files=files)}/landing_files.parquet"
    )
    assert main(["ingest", lake.root.path, "--landing", landing_path], spark) == 1
    assert capsys.readouterr().out.count("\tFAILED\t") == len(files)
