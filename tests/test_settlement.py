"""Tests that transfers are settled with the receiver's operator. All phone numbers are synthetic."""

from datetime import date

from tests.builders import block, frame, operator, make_msisdn, transfer, write_tables
from tests.compare import values_by_key, values
from walletlake.plans.reporting.numbering import (
    get_operator_prefixes,
    with_operator_by_prefix,
)
from walletlake.plans.reporting.queries import operator_settlement
from walletlake.runtime import create_small_dataframe

OPERATOR_CODES = ("OP", "OQ", "OR")
LATER_DATE = date(2026, 2, 1)


def make_number_blocks(spark, *rows):
    operators_df = create_small_dataframe(
        spark, zip(OPERATOR_CODES), "operator_code string"
    )
    return get_operator_prefixes(frame(spark, "number_prefixes", rows), operators_df)


def test_keeps_latest_valid_record_per_prefix(spark):
    prefixes_df = make_number_blocks(
        spark,
        block("+2101", "OP"),
        block("00 2101", " oq ", LATER_DATE),
        block("2102", "OR"),
        block("+2102", "OQ"),
        block("+2102", "unknown", LATER_DATE),
        block("+2102", None, LATER_DATE),
        *[block(prefix, "OP") for prefix in (None, "", "+210", "+2100000000", "+21x1")],
    )
    assert values_by_key(prefixes_df, "prefix", "operator_code") == {
        "+2101": "OQ",
        "+2102": "OQ",
    }


def test_operator_lookup_uses_longest_prefix_match(spark):
    prefixes_df = make_number_blocks(
        spark, block("+2101", "OP"), block("+210123", "OQ"), block("+210123456", "OR")
    )
    expected = {
        "+2101000000": "OP",
        "+2101230000": "OQ",
        "+2101234567": "OR",
        "+210": None,
        None: None,
    }
    result_df = with_operator_by_prefix(
        create_small_dataframe(spark, zip(expected), "number string"),
        "number",
        prefixes_df,
        "by",
    )
    assert values_by_key(result_df, "number", "by") == expected


def get_first_operator_payments(spark, data_dir) -> dict:
    positions_df = operator_settlement(spark, str(data_dir)).filter(
        "operator_code = 'OP'"
    )
    return values_by_key(positions_df, "other_operator_code", "paid")


def test_numbering_plan_overrides_operator_inferred_from_outgoing_transfers(
    spark, tmp_path
):
    ported = 5_000_000
    unlisted = 6_000_000
    receive_only = 7_000_000
    transfers = [
        transfer(f"to{wallet}", 1, wallet)
        for wallet in (ported, unlisted, receive_only)
    ]
    transfers += [
        transfer(f"from{wallet}", wallet, 1, operator_code="OQ")
        for wallet in (ported, unlisted)
    ]
    write_tables(
        tmp_path,
        wallet_transactions=transfers,
        wallet_operators=map(operator, OPERATOR_CODES),
        number_prefixes=[block(make_msisdn(ported)[:8], "OR")],
    )
    assert get_first_operator_payments(spark, tmp_path) == {
        "OR": 100,
        "OQ": 100,
        None: 100,
    }
    (tmp_path / "number_prefixes.parquet").unlink()
    assert get_first_operator_payments(spark, tmp_path) == {"OQ": 200, None: 100}
