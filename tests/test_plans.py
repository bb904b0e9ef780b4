"""Tests for physical plan properties that the jobs rely on for large and skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import input_file_name

from tests.compare import assert_tables_equal
from walletlake.datasets import TRANSACTIONS
from walletlake.operators.dedup import keep_latest
from walletlake.plans.bronze.zone import LINEAGE_COLUMNS
from walletlake.plans.fraud import queries as fraud
from walletlake.plans.fraud.mirrors import count_mirror_pairs
from walletlake.plans.layers import Layers
from walletlake.plans.periods import RUN_DATE
from walletlake.plans.profiling import columns, duplicates
from walletlake.plans.silver.build import clean
from walletlake.plans.silver.cleaning import parse_with_rows_seen, parse_columns
from walletlake.runtime import changed_settings


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def layers(spark, sample_tables) -> Layers:
    return Layers(spark, sample_tables)


def test_partial_deduplication_runs_before_shuffle(plan, layers):
    plan_text = plan(clean(layers.raw, TRANSACTIONS, RUN_DATE))
    assert re.search(
        r"Exchange hashpartitioning\(transaction_id.*\n.*WindowGroupLimit .* Partial",
        plan_text,
    )
    assert "rangepartitioning" not in plan_text and "SinglePartition" not in plan_text


def test_cleaning_codegen_stays_below_jit_method_size_limit(spark, plan, layers):
    raw_df = layers.raw(TRANSACTIONS).withColumns(
        {name: input_file_name() for name in LINEAGE_COLUMNS}
    )
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        validated_df = layers.registry().judge(
            parse_with_rows_seen(raw_df, TRANSACTIONS)
        )
        code = plan(
            keep_latest(validated_df, [TRANSACTIONS.key], TRANSACTIONS.recency),
            "codegen",
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_velocity_prunes_columns_and_partitions_by_sender_and_time_block(
    spark, plan, sample_tables
):
    plan_text = plan(fraud.sender_velocity(spark, sample_tables), "formatted")
    assert re.findall("ReadSchema: (.*)", plan_text) == [
        "struct<sender_msisdn:string,initiated_at:string>"
    ]
    assert re.search(r"windowspecdefinition\(sender_msisdn#\d+, _block", plan_text)


def test_transfer_filter_is_pushed_down(spark, plan, sample_tables):
    plan_text = plan(fraud.mirror_transfers(spark, sample_tables), "formatted")
    filters = re.findall("PushedFilters: (.*)", plan_text)
    assert filters and all(
        "EqualTo(transaction_type,TRANSFER)" in pushed for pushed in filters
    )


def test_large_dimensions_use_salted_join_without_nested_loop(
    spark, plan, awkward_tables, as_if_large
):
    plan_text = plan(Layers(spark, awkward_tables).fact())
    assert re.search(r"SortMergeJoin \[[^]]*_salt", plan_text)
    assert "NestedLoop" not in plan_text and "CartesianProduct" not in plan_text


def test_all_columns_are_profiled_in_one_scan(plan, layers):
    df = layers.raw(TRANSACTIONS)
    for profile_df in (
        columns.count_missing_values(df),
        columns.infer_column_types(df, TRANSACTIONS.columns),
    ):
        assert plan(profile_df).count("FileScan") == 1


def test_missing_value_counts_support_parquet_aggregate_pushdown(spark, plan, layers):
    expected = columns.count_missing_values(layers.raw(TRANSACTIONS)).toArrow()
    pushdown_conf = {
        "spark.sql.sources.useV1SourceList": "",
        "spark.sql.parquet.aggregatePushdown": "true",
    }
    with changed_settings(spark, pushdown_conf):
        pushdown_df = columns.count_missing_values(layers.raw(TRANSACTIONS))
        assert "PushedAggregation: [COUNT(" in plan(pushdown_df, "formatted")
        assert_tables_equal(pushdown_df, expected)


def test_mirror_pairs_are_counted_in_one_scan(plan, layers):
    assert (
        plan(
            count_mirror_pairs(parse_columns(layers.raw(TRANSACTIONS), TRANSACTIONS))
        ).count("FileScan")
        == 1
    )


def test_duplicates_are_counted_without_shuffling_wide_rows(plan, layers):
    plan_text = plan(
        duplicates.duplicate_summary(layers.raw(TRANSACTIONS), TRANSACTIONS)
    )
    shuffle_keys = re.findall(
        r"(\w+)#", "".join(re.findall("Exchange hashpartitioning.*", plan_text))
    )
    assert set(shuffle_keys) & set(TRANSACTIONS.columns) == {TRANSACTIONS.key}


def test_small_dimension_joins_do_not_materialize_transactions(layers):
    assert set(layers.raw(TRANSACTIONS).inputFiles()) <= set(layers.fact().inputFiles())
