"""Validate delivered CSV files and parse them into records and columns.

Spark's CSV reader validates individual records and silently repairs invalid bytes and unclosed quotes.
A delivery must be accepted or rejected as a whole file, with a reason, and column order varies
between files, so the files are parsed with column expressions instead.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    get,
    is_valid_utf8,
    lit,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
)

from walletlake.datasets import DATASETS
from walletlake.functions import csv_text

# File-level errors in order of precedence, each with its failure code and message.
_FILE_ERRORS = {
    "missing": ("MISSING", "was not delivered"),
    "hidden": (
        "UNREADABLE",
        "has a name that Spark skips; it must not start with _ or a dot",
    ),
    "unreadable": ("MALFORMED", "is not valid UTF-8"),
    "blank": ("EMPTY", "has no header"),
    "unclosed": ("MALFORMED", "ends inside a quoted field"),
    "too_large": (
        "MALFORMED",
        "has a record that is too large to read; a quote may be astray",
    ),
    "too_wide": ("MALFORMED", "has a record with more fields than its header"),
    "header_only": ("NO_ROWS", "has a header but no records"),
}


def verdict(rows_read: Column, **error_conditions: Column) -> Column:
    """Return a file's ``failure``, ``error_message`` and ``rows_read``, given a condition per error type."""

    def build_result(
        failure_code: str | None, message: Column, row_count: Column
    ) -> Column:
        return struct(
            lit(failure_code).alias("failure"),
            message.alias("error_message"),
            row_count.cast("bigint").alias("rows_read"),
        )

    failures = [
        when(
            error_conditions[name],
            build_result(code, concat("file_name", lit(f" {text}")), lit(0)),
        )
        for name, (code, text) in _FILE_ERRORS.items()
        if name in error_conditions
    ]
    return coalesce(*failures, build_result(None, lit(None), rows_read))


def expected_header() -> Column:
    """Return the expected columns for a file's ``dataset``; null for an unknown dataset."""
    return coalesce(
        *[
            when(col("dataset") == dataset.name, csv_text.text_array(dataset.columns))
            for dataset in DATASETS
        ]
    )


def unusual_header() -> Column:
    """Return a file's ``header``, or null if it is the expected one and need not be stored per record."""
    return when(~col("header").eqNullSafe(expected_header()), col("header"))


def split_records(files_df: DataFrame) -> DataFrame:
    """Explode small files' ``content`` into ``record`` rows with the validation result and ``unusual_header``.

    Every file produces one row with a null record; a failed file produces only that row.
    """
    text = col("content").cast("string")
    records = col("_records")
    fits_header = col("_fits")
    validation_result = verdict(
        size(records) - 1,
        missing=text.isNull(),
        unreadable=records.isNull(),
        blank=(size(records) == 0) & csv_text.is_blank(text),
        unclosed=~fits_header & csv_text.has_unclosed_quote(text),
        too_wide=~fits_header,
        header_only=size(records) == 1,
    )
    field_count = array_size("header")
    accepted_records = when(col("_verdict.failure").isNull(), records)
    return (
        files_df.withColumn(
            "_records", when(is_valid_utf8(text), csv_text.records(text))
        )
        .withColumn("header", csv_text.split_fields(get(records, 0)))
        .withColumn(
            "_fits",
            when(
                field_count > 0, csv_text.fits_field_count(text, field_count)
            ).otherwise(False),
        )
        .withColumns(
            {"_verdict": validation_result, "unusual_header": unusual_header()}
        )
        .select(
            "*",
            "_verdict.*",
            posexplode_outer(accepted_records).alias("_position", "record"),
        )
        .withColumn("record", when(col("_position") > 0, col("record")))
        .drop("content", "header", "_records", "_fits", "_verdict", "_position")
    )


def _value_at(position: Column) -> Column:
    return csv_text.parse_field_value(get("_fields", position))


@cache
def _expected_column_value(index: int) -> Column:
    return _value_at(coalesce(get("_positions", index), lit(index)))


def parse_columns(
    records_df: DataFrame, columns: tuple[str, ...], *passthrough_columns: Column
) -> DataFrame:
    """Parse each ``record`` of one dataset into string ``columns``, followed by ``passthrough_columns``.

    Columns are matched by header name, using the first of any duplicates, and are null if missing
    from the file or record. Any additional columns are preserved in ``_extra_fields``.
    """
    header = col("unusual_header")
    positions = transform(
        csv_text.text_array(columns),
        lambda name: (array_position(header, name) - 1).cast("int"),
    )
    extra_positions = array_except(
        sequence(lit(0), array_size(header) - 1), "_positions"
    )
    extra_fields = transform(
        extra_positions,
        lambda pos: struct(
            get(header, pos).alias("name"), _value_at(pos).alias("value")
        ),
    )
    return (
        records_df.filter(col("record").isNotNull())
        .withColumn("_fields", csv_text.split_fields(col("record")))
        .withColumn("_positions", when(header.isNotNull(), positions))
        .select(
            *[
                _expected_column_value(index).alias(name)
                for index, name in enumerate(columns)
            ],
            when(array_size(extra_positions) > 0, extra_fields).alias("_extra_fields"),
            *passthrough_columns,
        )
    )


def get_extra_field(name: str) -> Column:
    """Extract the column ``name`` from ``_extra_fields``."""
    return get(F.filter("_extra_fields", lambda field: field["name"] == name), 0)[
        "value"
    ].alias(name)
