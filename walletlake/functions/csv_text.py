"""Spark expressions for parsing the CSV dialect of the source files.

Files are comma-delimited UTF-8 with an optional BOM, a header and LF or CRLF line endings. Empty
lines are skipped. A field that starts with a quote may contain commas, line breaks and escaped
(doubled) quotes; any other quote is a literal character.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    concat,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Null markers used by the source systems (the pandas default NA values).
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching time linear and stack depth constant for any input length.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_LINE_END = r"(?:\r?\n|\z)"
_EMPTY_LINES = r"(?:\A\uFEFF)?+(?:\r?\n)*+"
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"


@cache
def text_array(texts: tuple[str, ...]) -> Column:
    """Return a string array literal. The result is cached because each element requires a JVM call."""
    return lit(list(texts)).cast("array<string>")


def is_blank(text: Column) -> Column:
    """Check whether the text contains only empty lines."""
    return text.rlike(rf"\A{_EMPTY_LINES}\z")


def has_unclosed_quote(text: Column) -> Column:
    """Check for an unclosed quoted field, assuming the text starts outside quotes."""
    return text.contains('"') & ~text.rlike(
        rf"\A{_EMPTY_LINES}(?:{_RECORD}{_LINE_END})*+\z"
    )


def fits_field_count(text: Column, max_fields: Column) -> Column:
    """Check whether the text consists of complete records with at most ``max_fields`` fields each."""
    pattern = rf"\A{_EMPTY_LINES}(?:{_FIELD}(?:,{_FIELD}){{0,%s}}+{_LINE_END})*+\z"
    return regexp_like(text, format_string(pattern, max_fields - 1))


def records(text: Column) -> Column:
    """Split the text into records, including the header, stopping before any with an unclosed quote."""
    return regexp_extract_all(
        text, lit(rf"\G{_EMPTY_LINES}(?!\z)({_RECORD}){_LINE_END}")
    )


def _unquote(field: Column) -> Column:
    quoted_pattern = rf'\A"({_QUOTED_CONTENT})"'
    unescaped = replace(regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_replace(field, quoted_pattern, ""))
    return when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"))
    simple_fields = split(record, ",")
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        simple_fields
    )


def parse_field_value(field: Column) -> Column:
    """Return the field unchanged, or null if it is one of ``NULL_TOKENS``."""
    return when(~array_contains(text_array(NULL_TOKENS), field), field)
