"""Expressions for totals, percentages, HyperLogLog sketches and monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    hll_sketch_agg,
    isnotnull,
    lit,
    rint,
    try_divide,
    when,
    xxhash64,
)

# 2^14 registers give a standard error of 0.8%.
_SKETCH_LG_CONFIG_K = 14


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum the values, optionally filtered by ``where``. Return 0 if there are none."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return an unrounded percentage, or null if ``denominator`` is 0."""
    return try_divide(numerator * 100.0, denominator)


def distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of the non-null values, hashing them first because it ignores empty strings."""
    return hll_sketch_agg(
        when(isnotnull(column), xxhash64(column)), _SKETCH_LG_CONFIG_K
    )


def to_cents(amount: Column) -> Column:
    """Convert an amount to cents without rounding, correcting only floating-point representation error.

    Whole and half cents sum exactly as doubles, in any order, up to about 4e13 currency units.
    Unlike a decimal, a double also handles extreme outliers, up to 1e306.
    """
    cents = amount * 100
    nearest_half_cent = rint(cents * 2) / 2
    return when(
        F.abs(cents - nearest_half_cent) <= F.abs(cents) * 1e-15, nearest_half_cent
    ).otherwise(cents)


def from_cents(cents: Column) -> Column:
    """Convert cents to an amount with two decimal places, rounding half away from zero.

    The inner round removes floating-point summation error so that half-cent ties round correctly.
    """
    return F.round(F.round(cents, 7)) / 100
