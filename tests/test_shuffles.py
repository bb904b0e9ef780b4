"""Tests that wide rows are shuffled only when they must be co-located with other rows."""

import random
from datetime import date

from pyspark.sql import DataFrame

from tests.builders import (
    DEFAULT_DELIVERY_DATE,
    agent,
    at,
    make_silver_df,
    customer,
    frame,
    operator,
    make_msisdn,
    registry,
    transaction,
)
from tests.compare import assert_tables_equal, values_by_key, values
from tests.conditions import measure_shuffle_bytes
from walletlake.datasets import AGENTS, CUSTOMERS, OPERATORS, TRANSACTIONS
from walletlake.plans.gold import refresh, snapshot, star
from walletlake.plans.models import behaviour
from walletlake.plans.periods import RUN_DATE
from walletlake.plans.silver import build, incremental
from walletlake.runtime import (
    ROWS_PER_SLICE,
    changed_settings,
    materialize,
    create_small_dataframe,
)
from walletlake.streaming.jobs import backfill
from walletlake.streaming.warehouse import SilverUpsert

ROWS, WIDTH = 1000, 4000
TOTAL_BYTES = ROWS * WIDTH
LATER_DATE = date(2026, 3, 20)


def make_padding(seed: int) -> str:
    """Return a synthetic string that resists compression and dominates the row size."""
    return random.Random(seed).randbytes(WIDTH // 2).hex()


def two_deliveries(spark, padded_column: str) -> DataFrame:
    """Materialize a large delivery and a small later one with new transactions and one correction."""
    rows = [
        transaction(
            f"T{n}",
            delivery_date=DEFAULT_DELIVERY_DATE if n < 0.9 * ROWS else LATER_DATE,
            **{padded_column: make_padding(n)},
        )
        for n in range(ROWS)
    ]
    rows.append(transaction("T0", amount="7", delivery_date=LATER_DATE))
    return materialize(frame(spark, TRANSACTIONS, rows))


def test_upsert_does_not_shuffle_existing_rows(spark, lake):
    raw_df = two_deliveries(spark, "transaction_ref")
    job = SilverUpsert(lake, registry(spark))
    assert (
        measure_shuffle_bytes(spark, lambda: backfill(job, raw_df)) < 1.3 * TOTAL_BYTES
    )
    assert values(build.read_silver(lake, TRANSACTIONS), "amount") == [7] + [100] * (
        ROWS - 1
    )


def test_merge_does_not_shuffle_rows_with_unique_ids(spark, lake):
    raw_df = two_deliveries(spark, "transaction_ref")
    ref_data = registry(spark)
    assert (
        measure_shuffle_bytes(
            spark, lambda: incremental.merge_by_month(lake, raw_df, ref_data)
        )
        < 0.1 * TOTAL_BYTES
    )
    rows_seen_by_id = values_by_key(
        build.read_cleaned(lake, TRANSACTIONS), "transaction_id", "rows_seen"
    )
    assert rows_seen_by_id == {f"T{n}": 1 if n else 2 for n in range(ROWS)}


def test_refresh_does_not_shuffle_unchanged_fact_rows(spark, lake):
    raw_df = two_deliveries(spark, "fees")
    customer_schema = (
        "customer_key bigint, msisdn string, valid_from timestamp, valid_to timestamp"
    )
    dimensions = star.Dimensions(
        create_small_dataframe(spark, [], customer_schema),
        create_small_dataframe(spark, [(1, "A1")], "agent_key bigint, agent_id string"),
        create_small_dataframe(
            spark, [(1, "OP")], "operator_key bigint, operator_code string"
        ),
    )
    lookups = registry(spark), dimensions
    refresh.load_fact(
        lake, raw_df.filter(raw_df.delivery_date <= DEFAULT_DELIVERY_DATE), *lookups
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: refresh.refresh_fact(lake, raw_df, DEFAULT_DELIVERY_DATE, *lookups),
    )
    assert shuffle_bytes < 0.4 * TOTAL_BYTES
    assert values(lake.fact_by_day().read(), "amount") == [7] + [100] * (ROWS - 1)


def test_behaviour_scoring_and_ranking_use_one_shuffle_each(spark):
    rows = [
        transaction(
            make_padding(n),
            sender_msisdn=make_msisdn(n % 200),
            receiver_msisdn=make_msisdn(n // 800),
            device_imei_hash=f"d{n // 800}",
            initiated_at=at(n // 800 * 20_000),
        )
        for n in range(ROWS)
    ]
    silver_df = materialize(make_silver_df(spark, TRANSACTIONS, rows))
    assert (
        measure_shuffle_bytes(
            spark, lambda: behaviour.compute_behaviour_scores(silver_df)
        )
        < 2.3 * TOTAL_BYTES
    )


def test_behaviour_scores_are_unchanged_when_wallet_is_split_across_tasks(spark):
    rng = random.Random(3)
    rows = [
        transaction(
            f"T{n}",
            sender_msisdn=make_msisdn(rng.choice([1, rng.randrange(40)])),
            receiver_msisdn=rng.choice([None, make_msisdn(rng.randrange(9))]),
            amount=rng.choice([None, "0", str(rng.randrange(900))]),
            currency=rng.choice([None, "XOF", "XOF", "GNF"]),
            device_imei_hash=rng.choice([None, "a", "a", "b"]),
            initiated_at=rng.choice([None, at(rng.randrange(86_400))]),
        )
        for n in range(300)
    ]
    silver_df = materialize(make_silver_df(spark, TRANSACTIONS, rows))
    expected_df = behaviour.compute_behaviour_scores(silver_df)
    with changed_settings(spark, {ROWS_PER_SLICE: "3"}):
        assert_tables_equal(behaviour.compute_behaviour_scores(silver_df), expected_df)


def test_rebuild_shuffles_customer_states_once_and_no_unique_transactions(spark, lake):
    raw_dfs = {
        TRANSACTIONS: two_deliveries(spark, "transaction_ref"),
        AGENTS: frame(spark, AGENTS, [agent()]),
        OPERATORS: frame(spark, OPERATORS, [operator()]),
    }
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: build.build_silver(lake, raw_dfs.get, RUN_DATE, [TRANSACTIONS])
    )
    assert shuffle_bytes < 0.1 * TOTAL_BYTES
    customers = [customer(f"C{n}", last_name=make_padding(n)) for n in range(ROWS)]
    extract_df = materialize(frame(spark, CUSTOMERS, customers))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: snapshot.snapshot_extracts(lake, extract_df, RUN_DATE)
    )
    assert shuffle_bytes < 1.3 * TOTAL_BYTES
    assert (
        build.read_silver(lake, TRANSACTIONS).count()
        == snapshot.read_snapshot(lake).count()
        == ROWS
    )
