"""Sketch-based estimates stay within their stated error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.compare import records, run_spec, values
from walletlake.datasets import DATASETS
from walletlake.plans.profiling import queries as profiling
from walletlake.plans.reporting import queries as reporting


@pytest.fixture(scope="module", params=["sample_tables", "awkward_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def silver(tables) -> list[dict]:
    return records(run_spec(tables, "silver_transactions"))


def filled(data_dir: str, table: str, column: str) -> list[str]:
    return (
        pq.read_table(f"{data_dir}/{table}.parquet", columns=[column])[column]
        .drop_null()
        .to_pylist()
    )


def test_approx_column_cardinality(spark, tables):
    estimates = records(profiling.approx_column_cardinality(spark, tables))
    table_by_dataset = {dataset.name: dataset.table for dataset in DATASETS}
    assert (
        len({(row["dataset"], row["column_name"]) for row in estimates})
        == len(estimates)
        == 49
    )
    for row in estimates:
        non_null_values = filled(
            tables, table_by_dataset[row["dataset"]], row["column_name"]
        )
        assert row["distinct_estimate"] <= row["filled_values"] == len(non_null_values)
        assert row["distinct_estimate"] == pytest.approx(
            len(set(non_null_values)), rel=0.05, abs=2
        )


def test_approx_heavy_keys(spark, tables):
    estimates = records(profiling.approx_heavy_keys(spark, tables))
    for column in (
        "sender_msisdn",
        "agent_id",
        "partner_merchant_id",
        "device_imei_hash",
    ):
        counts = Counter(filled(tables, "wallet_transactions", column))
        row_count, column_estimates = counts.total(), [
            row for row in estimates if row["column_name"] == column
        ]
        heavy_keys = {
            value for value, count in counts.items() if count >= 0.005 * row_count
        }
        assert heavy_keys <= {row["key_value"] for row in column_estimates}
        for row in column_estimates:
            assert row["column_rows"] == row_count
            assert counts[row["key_value"]] >= 0.004 * row_count
            assert row["estimated_rows"] == pytest.approx(
                counts[row["key_value"]], abs=0.001 * row_count
            )


def test_approx_active_wallets(spark, tables, silver):
    operators = values(run_spec(tables, "silver_operators"), "operator_code")
    senders = defaultdict(list)
    for row in silver:
        is_usable = (
            row["sender_msisdn"]
            and row["initiated_at"]
            and row["operator_code"] in operators
        )
        if is_usable and row["transaction_status"] == "SUCCESS":
            senders[row["operator_code"], row["initiated_at"].toordinal()].append(
                row["sender_msisdn"]
            )
    estimates = records(reporting.approx_active_wallets(spark, tables))
    assert len(estimates) == len(senders)
    for row in estimates:
        operator, day = row["operator_code"], row["activity_date"].toordinal()
        senders_30d = {
            sender
            for days_ago in range(30)
            for sender in senders.get((operator, day - days_ago), ())
        }
        assert row["transactions"] == len(senders[operator, day])
        assert row["daily_wallets"] == pytest.approx(
            len(set(senders[operator, day])), rel=0.05, abs=3
        )
        assert row["wallets_30d"] == pytest.approx(len(senders_30d), rel=0.05, abs=3)


def test_approx_amount_quantiles(spark, tables, silver):
    def get_group_key(row: dict) -> tuple:
        return row["operator_code"], row["currency"], row["transaction_type"]

    amounts_by_group = defaultdict(list)
    for row in silver:
        if row["amount"] is not None:
            amounts_by_group[get_group_key(row)].append(row["amount"])
    estimates = records(reporting.approx_amount_quantiles(spark, tables))
    assert len(estimates) == len(amounts_by_group)
    for row in estimates:
        amounts = sorted(amounts_by_group[get_group_key(row)])
        assert (row["transactions"], row["max_amount"]) == (len(amounts), amounts[-1])
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[column] in amounts
            assert (
                bisect_left(amounts, row[column])
                <= (quantile + 0.002) * len(amounts) + 1
            )
            assert (
                bisect_right(amounts, row[column])
                >= (quantile - 0.002) * len(amounts) - 1
            )
