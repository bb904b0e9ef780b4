"""Numbering plan lookups that map phone number prefixes to the receiving operator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring, upper

from walletlake.functions.msisdn import normalize_msisdn
from walletlake.functions.parsing import strip_whitespace
from walletlake.operators.dedup import keep_latest
from walletlake.operators.joins import balanced_join
from walletlake.plans.silver.validation import filter_known_operators
from walletlake.runtime import ensure_materialized

_PREFIX_PATTERN = r"\A\+\d{4,9}\z"


def get_operator_prefixes(raw_prefixes: DataFrame, operators: DataFrame) -> DataFrame:
    """Return one row per ``prefix``, with the most recently delivered valid ``operator_code``.

    Prefixes are normalized as MSISDNs, and codes are trimmed and upper-cased. A normalized row is valid if
    its prefix has 4 to 9 digits and its code is in ``operators``. Ties within a delivery are broken by
    the lowest code.
    """
    normalized = raw_prefixes.select(
        normalize_msisdn(col("prefix")).alias("prefix"),
        upper(strip_whitespace(col("operator_code"))).alias("operator_code"),
        "delivery_date",
    )
    valid = filter_known_operators(
        normalized.filter(col("prefix").rlike(_PREFIX_PATTERN)), operators
    )
    return keep_latest(valid, ["prefix"], ["delivery_date"]).drop("delivery_date")


def with_operator_by_prefix(
    df: DataFrame, msisdn_col: str, prefixes: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the operator of the longest prefix matching ``msisdn_col``, or null if none.

    Uses one equi-join per prefix length, so the joins need no shuffle when ``prefixes`` can be broadcast.
    """
    prefixes = ensure_materialized(prefixes)
    prefix_length = F.length("prefix")
    df = df.withColumn(output_col, lit(None).cast("string"))
    for (length,) in sorted(prefixes.select(prefix_length).distinct().collect()):
        lookup = (
            prefixes.filter(prefix_length == length)
            .select("prefix", "operator_code")
            .toDF("_prefix", "_serving")
        )
        df = balanced_join(
            df.withColumn("_prefix", substring(msisdn_col, 1, length)),
            lookup,
            ["_prefix"],
        )
        df = df.withColumn(output_col, coalesce("_serving", output_col)).drop(
            "_prefix", "_serving"
        )
    return df
