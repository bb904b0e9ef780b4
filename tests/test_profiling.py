"""Tests for raw data profiling, using inputs small enough to verify by hand."""

from datetime import datetime

from tests.builders import frame, transaction
from tests.compare import values_by_key, records, values
from walletlake.datasets import TRANSACTIONS
from walletlake.plans.profiling import columns, duplicates
from walletlake.runtime import create_small_dataframe


def test_single_non_numeric_value_infers_text_type(spark):
    df = create_small_dataframe(
        spark,
        [
            ("+7", "1.5", "1", "2026-01-01", None),
            (" 8 ", "2", "n.a.", "2026-01-01T10:00:00Z", None),
        ],
        "whole string, fraction string, mixed string, time string, unused string",
    )
    assert values_by_key(
        columns.infer_column_types(df, df.columns), "column_name", "inferred_type"
    ) == {
        "whole": "integer",
        "fraction": "number",
        "mixed": "text",
        "time": "text",
        "unused": "empty",
    }
    assert values(columns.with_inferred_types(df, df.columns), *df.columns) == [
        (7.0, 1.5, "1", datetime(2026, 1, 1), None),
        (8.0, 2.0, "n.a.", datetime(2026, 1, 1, 10), None),
    ]


def test_missing_pct_rounds_half_up_without_floating_point_error(spark):
    df = spark.range(20_000).selectExpr(
        "id", "if(id < 201, null, id) AS some", "nullif(id, 0) AS one"
    )
    assert values(
        columns.count_missing_values(df), "missing_rank", "column_name", "missing_pct"
    ) == [
        (1, "some", 1.01),
        (2, "one", 0.01),
    ]


def test_distinguishes_exact_duplicates_from_key_conflicts(spark):
    rows = [
        *[transaction("copied")] * 3,
        transaction(None),
        transaction(None, amount="100.0"),
    ]
    assert records(
        duplicates.duplicate_summary(frame(spark, TRANSACTIONS, rows), TRANSACTIONS)
    ) == [
        {
            "row_count": 5,
            "extra_rows": 3,
            "extra_pct": 60.0,
            "identical_rows": 3,
            "conflict_estimate": 3,
            "conflicting_keys": 1,
        }
    ]


def test_distinct_rows_with_same_concatenation_are_not_exact_duplicates(spark):
    value_pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("abc", ""),
        ("abc", None),
        ("", "abc"),
        (None, "abc"),
    ]
    rows = [
        transaction(error_code=code, partner_merchant_id=merchant)
        for code, merchant in value_pairs
    ]
    summary_df = duplicates.duplicate_summary(
        frame(spark, TRANSACTIONS, rows), TRANSACTIONS
    )
    assert values(summary_df, "identical_rows", "conflicting_keys") == [(0, 1)]
