"""Build raw rows and tables for tests. All names, numbers and ids are synthetic."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from walletlake.datasets import (
    AGENTS,
    CUSTOMERS,
    DATASETS,
    OPERATORS,
    TRANSACTIONS,
    Dataset,
)
from walletlake.plans.silver.cleaning import parse_and_normalize
from walletlake.plans.silver.validation import ReferenceData

DEFAULT_DELIVERY_DATE = date(2026, 1, 2)


def make_msisdn(number: int) -> str:
    return f"+210{number:09d}"


def _make_row(dataset: Dataset, defaults: dict, changes: dict) -> dict:
    row = {
        **dict.fromkeys(dataset.columns),
        "delivery_date": DEFAULT_DELIVERY_DATE,
        **defaults,
    }
    assert changes.keys() <= row.keys()
    return {**row, **changes}


def transaction(transaction_id: str | None = "T1", **changes) -> dict:
    defaults = {
        "transaction_id": transaction_id,
        "transaction_type": "TRANSFER",
        "sender_msisdn": make_msisdn(1),
        "receiver_msisdn": make_msisdn(2),
        "amount": "100",
        "currency": "XOF",
        "operator_code": "OP",
        "transaction_status": "SUCCESS",
        "initiated_at": "2026-01-01 10:00:00",
    }
    return _make_row(TRANSACTIONS, defaults, changes)


def customer(customer_id: str | None = "C1", **changes) -> dict:
    defaults = {
        "customer_id": customer_id,
        "msisdn": make_msisdn(1),
        "birth_date": "1988-07-21",
        "kyc_level": "LEVEL_1",
        "registration_date": "2025-03-01",
        "customer_status": "ACTIVE",
        "account_balance": "10",
    }
    return _make_row(CUSTOMERS, defaults, changes)


def agent(agent_id: str | None = "A1", **changes) -> dict:
    return _make_row(
        AGENTS, {"agent_id": agent_id, "onboarding_date": "2025-03-01"}, changes
    )


def operator(operator_code: str | None = "OP", **changes) -> dict:
    limits = {"transaction_limit_daily": "1000", "transaction_limit_monthly": "3000"}
    return _make_row(OPERATORS, {"operator_code": operator_code, **limits}, changes)


def block(
    prefix: str | None,
    operator_code: str | None,
    delivery_date: date = DEFAULT_DELIVERY_DATE,
) -> dict:
    return {
        "prefix": prefix,
        "operator_code": operator_code,
        "delivery_date": delivery_date,
    }


def to_csv_bytes(dataset: Dataset, rows: Iterable[dict]) -> bytes:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, dataset.columns, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue().encode()


def landing_file(
    file_id: int, content: bytes | None, dataset: str = "fx_rates", **changes
) -> dict:
    return {
        "file_id": file_id,
        "batch_id": "B1",
        "dataset": dataset,
        "file_name": f"{dataset}.csv",
        "delivery_date": DEFAULT_DELIVERY_DATE,
        "content": content,
        **changes,
    }


def _raw_schema(dataset: Dataset) -> pa.Schema:
    return pa.schema(
        {**dict.fromkeys(dataset.columns, pa.string()), "delivery_date": pa.date32()}
    )


SCHEMAS = {
    **{dataset.table: _raw_schema(dataset) for dataset in DATASETS},
    "customer_extracts": _raw_schema(CUSTOMERS),
    "landing_files": pa.schema(
        {
            "file_id": pa.int64(),
            **dict.fromkeys(("batch_id", "dataset", "file_name"), pa.string()),
            "delivery_date": pa.date32(),
            "content": pa.binary(),
        }
    ),
    "number_prefixes": pa.schema(
        {
            "prefix": pa.string(),
            "operator_code": pa.string(),
            "delivery_date": pa.date32(),
        }
    ),
    "fraud_reviews": pa.schema(
        {
            "review_id": pa.int64(),
            "transaction_id": pa.string(),
            "reviewed_at": pa.timestamp("us", "UTC"),
            "is_fraud": pa.bool_(),
        }
    ),
}


def frame(spark: SparkSession, table: Dataset | str, rows: Iterable[dict]) -> DataFrame:
    table_name = table.table if isinstance(table, Dataset) else table
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]))


def registry(spark: SparkSession, *agents: dict) -> ReferenceData:
    """Build reference data from the default operator and the given agents, or the default agent."""
    return ReferenceData.from_raw(
        frame(spark, AGENTS, agents or [agent()]), frame(spark, OPERATORS, [operator()])
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every source table to ``folder`` as Parquet. Omitted tables are written empty."""
    assert tables.keys() <= SCHEMAS.keys()
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(list(tables.get(name, ())), schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def at(offset_seconds: float) -> str:
    """Return the default transaction timestamp plus ``offset_seconds``, as a string."""
    return str(datetime(2026, 1, 1, 10) + timedelta(seconds=offset_seconds))


def transfer(
    transaction_id: str,
    sender: int,
    receiver: int,
    offset_seconds: float = 0,
    **changes,
) -> dict:
    parties = {
        "sender_msisdn": make_msisdn(sender),
        "receiver_msisdn": make_msisdn(receiver),
    }
    return transaction(
        transaction_id, **parties, initiated_at=at(offset_seconds), **changes
    )


def make_silver_df(
    spark: SparkSession, dataset: Dataset, rows: Iterable[dict]
) -> DataFrame:
    """Convert raw rows to the silver schema, treating all of them as current and valid."""
    return parse_and_normalize(frame(spark, dataset, rows), dataset).select(
        *dataset.columns
    )
