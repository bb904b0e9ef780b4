"""Check that bronze ingestion stores each valid file exactly once, as text, and reports every failed file."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from tests import plain_csv
from tests.builders import DEFAULT_DELIVERY_DATE, frame, landing_file
from tests.compare import values_by_key, records, values
from tests.conditions import stopped_before_commit
from walletlake.datasets import DATASETS, TRANSACTIONS
from walletlake.plans.bronze import queries
from walletlake.plans.bronze.zone import BronzeZone
from walletlake.runtime import changed_settings
from walletlake.sources.csv_folders import MAX_RECORD_BYTES, list_dataset_files
from walletlake.streaming.queries import stream_bronze_ingest

FX_RATES_CSV = b"rate_date,exchange_rate\n2026-01-02,0.0650\n"


@pytest.fixture
def bronze(lake) -> BronzeZone:
    return BronzeZone(lake.bronze)


def test_ingest_preserves_raw_text_and_adds_lineage(spark, bronze):
    content = b"source,exchange_rate\nbank,0.0650\n"
    bronze.ingest(frame(spark, "landing_files", [landing_file(1, content)]))
    (row,) = records(bronze.read("fx_rates"))
    assert datetime.fromisoformat(row.pop("_ingested_at")).utcoffset() == timedelta(0)
    assert row == {
        "rate_date": None,
        "exchange_rate": "0.0650",
        "_extra_fields": [{"name": "source", "value": "bank"}],
        "_source_file": "fx_rates.csv",
        "_batch_id": "B1",
        "_file_id": 1,
        "ingestion_date": DEFAULT_DELIVERY_DATE,
    }
    (partition,) = values(bronze.outcomes(), "output_partition")
    assert (
        partition == "fx_rates/ingestion_date=2026-01-02"
        and (bronze.folder / partition).exists()
    )


def test_file_failures_are_reported_and_isolated(spark, bronze):
    # The corrupt files are synthetic test data.
    contents = [
        FX_RATES_CSV,
        None,
        b"",
        FX_RATES_CSV + b'"cut',
        FX_RATES_CSV + b"1,2,3",
        b"rate_date\n",
    ]
    bronze.ingest(
        frame(
            spark,
            "landing_files",
            [landing_file(*entry) for entry in enumerate(contents)],
        )
    )
    assert values_by_key(bronze.outcomes(), "file_id", "error_message") == {
        0: None,
        1: "fx_rates.csv was not delivered",
        2: "fx_rates.csv has no header",
        3: "fx_rates.csv ends inside a quoted field",
        4: "fx_rates.csv has a record with more fields than its header",
        5: "fx_rates.csv has a header but no records",
    }
    assert values(bronze.read("fx_rates"), "_file_id") == [0]


def test_uncommitted_load_is_invisible_and_rerun_is_idempotent(spark, bronze):
    later_date = date(2026, 1, 5)
    landing_rows = [
        landing_file(1, FX_RATES_CSV),
        landing_file(2, FX_RATES_CSV),
        landing_file(3, FX_RATES_CSV, delivery_date=later_date),
    ]
    files_df = frame(spark, "landing_files", landing_rows)
    bronze.ingest(files_df.filter("file_id = 1"))
    with stopped_before_commit(bronze.folder):
        bronze.ingest(files_df)
    assert values(bronze.read("fx_rates"), "_file_id") == [1]
    bronze.ingest(files_df)
    bronze.ingest(files_df)
    stored_rows = values(bronze.read("fx_rates"), "_file_id", "ingestion_date")
    assert stored_rows == [
        (1, DEFAULT_DELIVERY_DATE),
        (2, DEFAULT_DELIVERY_DATE),
        (3, later_date),
    ]
    assert len(bronze.loads()) == 2
    assert (len(bronze.locations()), len(bronze.unused_folders())) == (3, 2)


def test_interrupted_ingest_preserves_committed_loads(spark, bronze, monkeypatch):
    files_df = frame(
        spark, "landing_files", [landing_file(n, FX_RATES_CSV) for n in range(4)]
    )
    original_store = BronzeZone.store

    def fail_after_first_load(zone, load):
        if zone.loads():
            raise OSError("stopped on purpose")
        original_store(zone, load)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(BronzeZone, "store", fail_after_first_load)
        bronze.ingest(files_df, files_per_load=2)
    assert values(bronze.read("fx_rates"), "_file_id") == [0, 1]
    bronze.ingest(files_df, files_per_load=2)
    assert values(bronze.read("fx_rates"), "_file_id") == [0, 1, 2, 3]
    assert len(bronze.read("fx_rates").inputFiles()) == 2


def test_handles_special_file_names_oversized_records_and_late_files(
    spark, bronze, tmp_path
):
    file_names = {
        "fx_rates": "fx[1].csv",
        "hidden": "_fx.csv",
        "huge": "huge.csv",
        "late": "late.csv",
    }
    # The stray quotes are synthetic test data.
    for name, content in zip(
        file_names.values(),
        (FX_RATES_CSV, FX_RATES_CSV, b'a,b\n"' + b"1,2\n" * 500 + b'",3\n'),
    ):
        (tmp_path / name).write_bytes(content)

    def ingest_and_get_failures() -> dict:
        paths = {dataset: str(tmp_path / name) for dataset, name in file_names.items()}
        with changed_settings(spark, {MAX_RECORD_BYTES: "1000"}):
            bronze.ingest(list_dataset_files(spark, paths, "B1", DEFAULT_DELIVERY_DATE))
        return values_by_key(bronze.outcomes(), "dataset", "failure")

    assert ingest_and_get_failures() == {
        "fx_rates": None,
        "hidden": "UNREADABLE",
        "huge": "MALFORMED",
        "late": "MISSING",
    }
    assert (
        "too large"
        in values_by_key(bronze.outcomes(), "dataset", "error_message")["huge"]
    )
    (tmp_path / "late.csv").write_bytes(FX_RATES_CSV)
    assert ingest_and_get_failures()["late"] is None
    assert values(bronze.lineage(), "dataset") == ["fx_rates", "late"]


def test_prevents_path_traversal_via_dataset_name(spark, lake, bronze):
    bronze.ingest(
        frame(spark, "landing_files", [landing_file(1, FX_RATES_CSV, "../elsewhere")])
    )
    assert lake.root.find("*") == ["bronze"]
    assert values(bronze.lineage(), "dataset") == ["../elsewhere"]


@pytest.fixture(scope="module")
def landed(sample_tables):
    return plain_csv.read_landing_files(sample_tables)


def test_sample_file_outcomes_match_reference(spark, sample_tables, landed):
    def build_expected_outcome(file, parsed):
        partition = (
            None
            if parsed.failure
            else f"{file['dataset']}/ingestion_date={file['delivery_date']}"
        )
        status_fields = (
            "FAILED" if parsed.failure else "SUCCESS",
            parsed.failure,
            len(parsed.records),
        )
        return (
            file["file_id"],
            file["batch_id"],
            file["dataset"],
            *status_fields,
            partition,
        )

    report = records(queries.bronze_ingest_batch(spark, sample_tables))
    assert plain_csv.tally(report) == Counter(
        build_expected_outcome(*entry) for entry in landed
    )


def test_sample_transactions_match_reference(spark, sample_tables, landed):
    expected = Counter(
        (*row.values(), file["file_name"], file["batch_id"], file["delivery_date"])
        for file, parsed in landed
        if file["dataset"] == TRANSACTIONS.name
        for row in parsed.rows(TRANSACTIONS.columns)
    )
    assert (
        plain_csv.tally(records(queries.bronze_transactions(spark, sample_tables)))
        == expected
    )


def test_sample_inventory_matches_reference_after_resume(spark, sample_tables, landed):
    batch_ids_by_partition = defaultdict(list)
    for file, parsed in landed:
        batch_ids_by_partition[file["dataset"], file["delivery_date"]] += [
            file["batch_id"]
        ] * len(parsed.records)
    expected = Counter(
        (*key, len(set(ids)), len(ids))
        for key, ids in batch_ids_by_partition.items()
        if ids
    )
    assert (
        plain_csv.tally(records(queries.bronze_resume_after_stop(spark, sample_tables)))
        == expected
    )


def test_streamed_sample_batches_match_reference(spark, sample_tables, landed):
    report = records(stream_bronze_ingest(spark, sample_tables))
    assert sorted(row["batch_id"] for row in report) == sorted(
        {file["batch_id"] for file, _ in landed}
    )
    for row in report:
        batch = [
            (file, parsed)
            for file, parsed in landed
            if file["batch_id"] == row["batch_id"]
        ]
        failed_datasets = [file["dataset"] for file, parsed in batch if parsed.failure]
        assert row == {
            "batch_id": row["batch_id"],
            "files_ingested": len(batch) - len(failed_datasets),
            "files_failed": len(failed_datasets),
            "rows_stored": sum(len(parsed.records) for _, parsed in batch),
            "failed_datasets": sorted(set(failed_datasets)),
            "status": "FAILED" if failed_datasets else "SUCCESS",
        }


def test_sample_header_drift_matches_reference(spark, sample_tables, landed):
    columns_by_dataset = {dataset.name: list(dataset.columns) for dataset in DATASETS}
    expected = Counter()
    for file, parsed in landed:
        schema_columns, header = columns_by_dataset[file["dataset"]], parsed.header
        if header and header != schema_columns:
            missing = tuple(name for name in schema_columns if name not in header)
            known = [name for name in header if name in schema_columns]
            unknown = tuple(sorted(set(header) - set(schema_columns)))
            expected[
                file["dataset"],
                missing,
                unknown,
                known != sorted(known, key=schema_columns.index),
            ] += 1
    actual = {
        (dataset, tuple(missing), tuple(unknown), is_reordered): file_count
        for dataset, missing, unknown, is_reordered, file_count, *_ in queries.bronze_header_drift(
            spark, sample_tables
        ).collect()
    }
    assert expected and actual == expected
