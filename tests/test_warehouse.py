"""End-to-end tests from CSV files to the validated star schema, through the Python API and the CLI."""

from collections import defaultdict
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import plain_csv
from tests.builders import (
    agent,
    to_csv_bytes,
    customer,
    operator,
    transaction,
    transfer,
    write_tables,
)
from tests.compare import assert_tables_equal, run_spec, values
from walletlake.cli import main
from walletlake.datasets import DATASETS
from walletlake.plans import warehouse
from walletlake.plans.periods import PERIOD_START

DEFAULT_BATCH = {
    "transactions": [
        transaction("T1", agent_id="A1"),
        transaction("T2", agent_id="A2"),
    ],
    "customers": [customer()],
    "agents": [agent("A1")],
    "operators": [operator()],
    "fx_rates": [{"rate_date": "2026-01-02", "exchange_rate": "0.065"}],
}
KYC_LEVELS_SQL = "SELECT transaction_id, kyc_level FROM fact_transaction JOIN dim_customer USING (customer_key)"


def group_records_by_table(parsed_files: list) -> dict[str, list[dict]]:
    """Group the records from the reference CSV parser by raw table."""
    datasets = {dataset.name: dataset for dataset in DATASETS}
    tables = defaultdict(list)
    for file, parsed in parsed_files:
        dataset, day = datasets[file["dataset"]], file["delivery_date"]
        tables[dataset.table] += [
            {**row, "delivery_date": day} for row in parsed.rows(dataset.columns)
        ]
    return tables


def compute_expected_fact(folder: str, tmp_dir: Path):
    """Read the landing files with the reference CSV parser and run the fact table spec on the records."""
    tables = group_records_by_table(plain_csv.read_landing_files(folder))
    customers = run_spec(
        write_tables(tmp_dir / "records", **tables), "silver_customers"
    ).to_pylist()
    string_rows = [
        {name: str(value) for name, value in row.items() if value is not None}
        for row in customers
    ]
    tables["customer_extracts"] = [
        {**row, "delivery_date": PERIOD_START} for row in string_rows
    ]
    return run_spec(
        write_tables(tmp_dir / "with extract", **tables), "fact_transaction"
    )


@pytest.fixture
def command(spark, lake):
    return lambda name, *options: main(
        [name, lake.root.path, *map(str, options)], spark
    )


@pytest.fixture
def batch(tmp_path):
    """Return a factory that writes a CSV batch, skipping datasets set to None, and returns its CLI options."""

    def write_batch(day: str, **overrides) -> list:
        folder = tmp_path / day
        folder.mkdir()
        for dataset in DATASETS:
            if (rows := {**DEFAULT_BATCH, **overrides}[dataset.name]) is not None:
                (folder / f"{dataset.name}.csv").write_bytes(
                    to_csv_bytes(dataset, rows)
                )
        return ["--csv", folder, "--batch-id", day, "--delivery-date", day]

    return write_batch


def test_initial_load_of_sample_files_matches_spec(spark, sample_tables, tmp_path):
    assert_tables_equal(
        warehouse.build_warehouse_from_files(spark, sample_tables),
        compute_expected_fact(sample_tables, tmp_path),
    )


def test_stage_reports_missing_upstream_input(command):
    with pytest.raises(SystemExit, match="Run the earlier stages first"):
        command("check")


def test_unknown_dataset_can_be_ingested_and_queried(command, tmp_path):
    (tmp_path / "shops.csv").write_text("id,Daily fee,ID\nM1,0.50,twin\nM2,N/A\n")
    assert command("ingest", "--file", "merchants", tmp_path / "shops.csv") == 0
    assert (
        command("sql", "SELECT * FROM bronze_merchants", "--output", tmp_path / "found")
        == 0
    )
    assert values(
        pq.read_table(tmp_path / "found"), "id", "Daily fee", "_source_file"
    ) == [
        ("M1", "0.50", "shops.csv"),
        ("M2", None, "shops.csv"),
    ]


def test_streaming_job_runs_from_cli(command, tmp_path):
    tables = write_tables(
        tmp_path / "tables",
        wallet_transactions=[transfer("a", 1, 2), transfer("b", 2, 1)],
    )
    assert (
        command(
            "stream", "mirror_alerts", "--inbox", f"{tables}/*_transactions.parquet"
        )
        == 0
    )
    assert (
        command(
            "sql", "SELECT * FROM mirror_alerts_raised", "--output", tmp_path / "found"
        )
        == 0
    )
    assert values(
        pq.read_table(tmp_path / "found"), "transaction_id_a", "transaction_id_b"
    ) == [("a", "b")]
