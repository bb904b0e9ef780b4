"""Parse raw records and deduplicate them to the latest version of each."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from walletlake.datasets import Dataset
from walletlake.functions.msisdn import normalize_msisdn
from walletlake.functions.parsing import as_date, as_number, as_time
from walletlake.operators.dedup import (
    keep_latest,
    keep_latest_with_aggregates,
    split_duplicate_candidates,
)
from walletlake.runtime import can_broadcast, is_plain_scan, ensure_materialized

ColumnParser = Callable[[Column], Column]


def get_column_parsers(dataset: Dataset) -> dict[str, ColumnParser]:
    """Map each non-string column to its parser."""
    return {
        **dict.fromkeys(dataset.numbers, as_number),
        **dict.fromkeys(dataset.dates, as_date),
        **dict.fromkeys(dataset.times, as_time),
    }


@cache
def _cached_parse_expression(read: ColumnParser, name: str) -> Column:
    """Return the parse expression for column ``name``.

    Cached because building it takes hundreds of JVM calls, too many to repeat for each incremental load.
    """
    return read(col(name))


def _apply_parsers(raw: DataFrame, parsers: Mapping[str, ColumnParser]) -> DataFrame:
    return raw.withColumns(
        {
            name: _cached_parse_expression(parsers[name], name)
            for name in raw.columns
            if name in parsers
        }
    )


def parse_columns(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse the numeric, date and timestamp columns. Unparseable values become null."""
    return _apply_parsers(raw, get_column_parsers(dataset))


def parse_and_normalize(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse the columns and normalize the phone numbers."""
    return _apply_parsers(
        raw,
        {
            **get_column_parsers(dataset),
            **dict.fromkeys(dataset.phones, normalize_msisdn),
        },
    )


def _get_dedup_keys(dataset: Dataset) -> list[str]:
    """Return the business key, or all columns if there is none, so that only exact duplicates match."""
    return [dataset.key] if dataset.key else list(dataset.columns)


def drop_null_keys(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Drop rows whose business key is null."""
    return df.filter(col(dataset.key).isNotNull()) if dataset.key else df


def _should_split_duplicates(
    raw: DataFrame, dataset: Dataset, keys: Sequence[str]
) -> bool:
    """Return whether to split out duplicate keys first, so that unique rows skip the sort and shuffle.

    This requires a plain scan of a large table and keys that parsing and normalization leave unchanged.
    Datasets without ``dated_by`` are excluded, as they are small tables redelivered as full snapshots.
    """
    keys_unchanged = set(keys).isdisjoint(
        [*get_column_parsers(dataset), *dataset.phones]
    )
    return (
        bool(dataset.dated_by)
        and keys_unchanged
        and is_plain_scan(raw)
        and not can_broadcast(raw)
    )


def get_latest_versions(
    raw: DataFrame, dataset: Dataset, per: Sequence[str] = ()
) -> DataFrame:
    """Parse the rows and return the latest record for each non-null key within each ``per`` group."""
    order_cols = [name for name in dataset.recency if name not in per]
    raw = drop_null_keys(raw, dataset)
    keys = [*_get_dedup_keys(dataset), *per]
    if not _should_split_duplicates(raw, dataset, keys):
        return keep_latest(parse_and_normalize(raw, dataset), keys, order_cols)
    candidates, unique = split_duplicate_candidates(raw, keys)
    return keep_latest(
        parse_and_normalize(candidates, dataset), keys, order_cols
    ).unionByName(parse_and_normalize(unique, dataset))


def parse_with_rows_seen(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse the rows and initialize ``rows_seen`` to 1."""
    return parse_and_normalize(raw, dataset).withColumn(
        "rows_seen", lit(1).cast("bigint")
    )


def deduplicate_records(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse the rows and keep the latest record per key, with the key's input row count in ``rows_seen``."""
    raw = ensure_materialized(raw)
    if not _should_split_duplicates(raw, dataset, _get_dedup_keys(dataset)):
        return _keep_latest_with_counts(raw, dataset)
    candidates, unique = split_duplicate_candidates(raw, _get_dedup_keys(dataset))
    return _keep_latest_with_counts(candidates, dataset).unionByName(
        parse_with_rows_seen(unique, dataset)
    )


def _keep_latest_with_counts(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Keep the latest record per key and count its input rows. Expects ``raw`` in file order.

    Null-key rows are not duplicates of one another. Each gets a surrogate ID from its position in the
    stored files, which is stable across task retries, so all are kept and spread evenly across partitions.
    """
    if dataset.key:
        surrogate_id = when(
            isnull(dataset.key), monotonically_increasing_id()
        ).otherwise(0)
        keys = [dataset.key, "_identity"]
    else:
        surrogate_id = struct(*dataset.columns)
        keys = ["_identity"]
    parsed = parse_with_rows_seen(raw, dataset).withColumn("_identity", surrogate_id)
    return keep_latest_with_aggregates(
        parsed, keys, dataset.recency, rows_seen=F.sum
    ).drop("_identity")
