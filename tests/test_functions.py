"""Tests for column expressions: string parsing, phone numbers, UTC timestamps and monetary amounts."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, concat_ws, count

from tests.compare import values_by_key
from walletlake.functions import times
from walletlake.functions.measures import from_cents, percent, to_cents, total
from walletlake.functions.msisdn import is_valid_msisdn, msisdn_format, normalize_msisdn
from walletlake.functions.parsing import as_date, as_number, as_time
from walletlake.runtime import changed_settings, create_small_dataframe


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Yield a helper that asserts an expression maps each input string to its expected value."""

    def assert_cases(expression, cases: dict) -> None:
        input_df = create_small_dataframe(
            spark, [(text,) for text in cases], "text string"
        )
        assert (
            values_by_key(
                input_df.withColumn("value", expression(col("text"))), "text", "value"
            )
            == cases
        )

    with changed_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_cases


def test_parses_numbers(check):
    valid_cases = {
        "-5": -5.0,
        ".5": 0.5,
        "7.": 7.0,
        "+1.2E+04": 12000.0,
        " 3.50\t": 3.5,
        "1" + "0" * 40: 1e40,
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "1,5",
        "5d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e400",
        "9" * 400,
        "\xa05",
        "٥",
    ]
    check(as_number, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_parses_dates(check):
    valid_cases = {
        " 2024-02-29\n": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    invalid_inputs = [
        None,
        "1990",
        "2026-1-1",
        "2026-02-29",
        "0000-01-01",
        "2026-01-01 00:00:00",
        "soon",
    ]
    check(as_date, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_timestamps_without_offset_default_to_utc(check):
    valid_cases = {
        "2026-03-08": datetime(2026, 3, 8),
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        "\t2026-03-08T02:30:00 ": datetime(2026, 3, 8, 2, 30),
        "2026-03-08T02:30:00Z\n": datetime(2026, 3, 8, 2, 30),
        "2026-03-08T00:30:00+01:00": datetime(2026, 3, 7, 23, 30),
        "2026-03-08 02:30:00.1234569-00:30": datetime(2026, 3, 8, 3, 0, 0, 123456),
    }
    invalid_inputs = [
        None,
        "2026-03-08 02:30",
        "2026-03-08 24:00:00",
        "2026-03-08 02:30:00 UTC",
        "now",
    ]
    check(as_time, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_normalizes_msisdn_to_canonical_form(check):
    # All phone numbers in these tests are fictitious.
    variants = [
        "+210555000111",
        "+210 555 000111",
        "00210555000111",
        "210555000111",
        "\t+210555000111\n",
    ]
    cases = {
        **dict.fromkeys(variants, "+210555000111"),
        "+210\xa0555": "+210\xa0555",
        "00" + "7" * 25: "+" + "7" * 20,
        "+00210": "+00210",
        " ": "+",
        None: None,
    }
    check(normalize_msisdn, cases)
    check(lambda text: normalize_msisdn(normalize_msisdn(text)), cases)


def test_valid_msisdn_has_ten_to_fifteen_digits(check):
    length_cases = {
        "+" + "1" * num_digits: 10 <= num_digits <= 15 for num_digits in (9, 10, 15, 16)
    }
    check(
        is_valid_msisdn,
        {**length_cases, "210555000111": False, "+210555000111\n": False, None: None},
    )


def test_msisdn_format_returns_first_matching_class(check):
    cases = {
        None: "NULL",
        " +210555000111 ": "E164_VALID",
        "00210 555000111": "PREFIX_00",
        "210 555000111": "CONTAINS_SPACE",
        "210555000111": "MISSING_PLUS",
        "+210\t555000111": "OTHER_INVALID",
        "": "OTHER_INVALID",
    }
    check(msisdn_format, cases)


def test_date_parts_ignore_session_time_zone(check):
    def format_date_parts(text):
        timestamp = as_time(text)
        shifted_timestamp = times.add_duration(
            times.hour_start(timestamp), timedelta(days=8)
        )
        date_parts = [
            times.utc_date(timestamp),
            times.utc_month(timestamp),
            times.utc_hour(timestamp),
        ]
        return concat_ws(
            "|", *date_parts, times.format_utc_timestamp(shifted_timestamp)
        )

    cases = {
        "2026-03-01 00:10:00": "2026-03-01|2026-03-01|0|2026-03-09 00:00:00",
        "1969-12-31 23:59:59.5": "1969-12-31|1969-12-01|23|1970-01-08 23:00:00",
    }
    check(format_date_parts, cases)


def test_amounts_round_half_away_from_zero(check):
    cases = {"1.005": 1.01, "-1.005": -1.01, "2.675": 2.68, "0.004999": 0.0, None: None}
    check(lambda text: from_cents(to_cents(as_number(text))), cases)


def test_empty_input_gives_zero_total_and_null_percentage(spark):
    totals_df = spark.range(0).agg(total("id"), percent(total("id"), count("*")))
    assert tuple(totals_df.first()) == (0, None)


def test_amounts_are_rounded_once_and_stay_finite(check):
    check(
        lambda text: from_cents(to_cents(as_number(text))),
        {"0.0049996": 0.0, "0.005": 0.01},
    )
    check(
        lambda text: from_cents(to_cents(as_number(text))) < float("inf"),
        {"1e303": True},
    )
