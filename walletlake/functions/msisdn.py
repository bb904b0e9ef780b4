"""Expressions for phone numbers (MSISDNs), the only join key between transactions and customers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

from walletlake.functions.parsing import strip_whitespace

# E.164 format: a plus sign followed by 10 to 15 digits.
_E164_PATTERN = r"\A\+\d{10,15}\z"
# Captures up to 20 characters after a leading 00, otherwise everything after an optional leading plus.
_STRIP_PREFIX_PATTERN = r"(?s)\A(?:00(.{0,20}).*|\+?(.*))"


def is_valid_msisdn(number: Column) -> Column:
    """Check whether the number is in E.164 format, with no surrounding whitespace."""
    return number.rlike(_E164_PATTERN)


def normalize_msisdn(raw: Column) -> Column:
    """Remove whitespace and normalize the prefix to ``+``. The result may still be invalid."""
    compact = regexp_replace(raw, r"\s+", "")
    return when(is_valid_msisdn(raw), raw).otherwise(
        regexp_replace(compact, _STRIP_PREFIX_PATTERN, "+$1$2")
    )


def msisdn_format(raw: Column) -> Column:
    """Classify the format of a raw number, returning the first matching category."""
    trimmed = strip_whitespace(raw)
    return (
        when(raw.isNull(), "NULL")
        .when(is_valid_msisdn(trimmed), "E164_VALID")
        .when(trimmed.startswith("00"), "PREFIX_00")
        .when(trimmed.contains(" "), "CONTAINS_SPACE")
        .when(trimmed.rlike(r"\A\d++\z"), "MISSING_PLUS")
        .otherwise("OTHER_INVALID")
    )
