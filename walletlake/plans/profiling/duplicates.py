"""Profile duplicate business keys in raw data. Comparisons are exact and null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from walletlake.datasets import Dataset
from walletlake.functions.measures import percent, total
from walletlake.operators.joins import balanced_join
from walletlake.operators.rules import failure_reasons


def _row_hash(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of string columns, length-prefixed so that distinct rows serialize differently."""
    lengths = array(*map(octet_length, columns)).cast("string")
    return unhex(sha2(concat_ws("", lengths, *columns), 256))


def duplicate_summary(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Count rows with duplicate keys, distinguishing exact duplicates from conflicting versions.

    Only the key and a digest of each row are shuffled.
    """
    occurrences = col("count")
    extra_rows = col("extra_rows")
    return (
        raw.groupBy(dataset.key, _row_hash(dataset.columns).alias("digest"))
        .count()
        .groupBy(dataset.key)
        .agg(
            F.sum(occurrences).alias("rows"),
            count("*").alias("versions"),
            total(occurrences, occurrences > 1).alias("twins"),
        )
        .agg(
            total("rows").alias("row_count"),
            total(col("rows") - 1).alias("extra_rows"),
            total("twins").alias("identical_rows"),
            count_if(col("versions") > 1).alias("conflicting_keys"),
        )
        .select(
            "row_count",
            extra_rows,
            percent(extra_rows, col("row_count")).alias("extra_pct"),
            "identical_rows",
            greatest(2 * extra_rows - col("identical_rows"), lit(0)).alias(
                "conflict_estimate"
            ),
            "conflicting_keys",
        )
    )


def find_duplicate_rows(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return every row whose key occurs more than once, adding ``copies`` and ``days_after_first``."""
    keyed_rows = raw.withColumn("_key", struct(dataset.key))
    duplicate_keys = (
        keyed_rows.groupBy("_key")
        .agg(count("*").alias("copies"), F.min("delivery_date").alias("first_delivery"))
        .filter(col("copies") > 1)
    )
    delay_days = datediff("delivery_date", "first_delivery").alias("days_after_first")
    return balanced_join(keyed_rows, duplicate_keys, ["_key"], "inner").select(
        *raw.columns, "copies", delay_days
    )


def find_conflicting_columns(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """For each non-null key with conflicting versions, list the columns in which they differ."""
    conflict_conditions = {
        name: (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)
        for name in dataset.columns
        if name != dataset.key
    }
    return (
        find_duplicate_rows(raw.filter(col(dataset.key).isNotNull()), dataset)
        .groupBy(*dataset.columns)
        .count()
        .groupBy(dataset.key)
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
            failure_reasons(conflict_conditions).alias("differing_columns"),
        )
        .filter(col("versions") > 1)
    )
