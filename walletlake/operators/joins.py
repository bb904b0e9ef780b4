"""Skew-aware joins for data in which a few keys account for most of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    unix_micros,
    xxhash64,
)

from walletlake.functions.times import (
    to_micros,
    add_duration,
    time_bucket,
    time_buckets,
)
from walletlake.operators.frames import union_all
from walletlake.runtime import (
    can_broadcast,
    is_plain_scan,
    materialize_with_count,
    ensure_materialized,
    rows_per_slice,
    get_shuffle_partitions,
)

# In high-fanout joins, such as band joins, skew detection counts each row as this many rows.
_HIGH_FANOUT_THRESHOLD = 100
# Maximum number of skewed keys (12 bytes each) to broadcast. Larger sets use a shuffle join.
MOST_BROADCAST_KEYS = 1_000_000


def find_skewed_keys(
    counts: DataFrame, keys: Sequence[str], row_weight: int = 1
) -> DataFrame | None:
    """Return the hash of each skewed key and the number of slices it needs, or None if there is no skew.

    ``counts`` holds the row ``count`` per ``keys``, or per their ``_hash``.
    """
    spark = counts.sparkSession
    slice_size = max(rows_per_slice(spark) // row_weight, 2)
    num_slices = least(
        ceil(F.max("count") / slice_size), lit(4 * get_shuffle_partitions(spark))
    )
    hashed = (
        counts
        if "_hash" in counts.columns
        else counts.withColumn("_hash", xxhash64(*keys))
    )
    skewed_keys, num_skewed = materialize_with_count(
        hashed.filter(col("count") > slice_size)
        .groupBy("_hash")
        .agg(num_slices.cast("int").alias("_slices"))
    )
    if not num_skewed:
        return None
    return broadcast(skewed_keys) if num_skewed <= MOST_BROADCAST_KEYS else skewed_keys


def _count_by_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(xxhash64(*keys).alias("_hash")).count()


def measured(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return the DataFrame and whether it can be broadcast.

    Size estimates tend to be too high, so one that looks too large is materialized and checked again.
    """
    if can_broadcast(rows):
        return rows, True
    materialized = ensure_materialized(rows)
    return materialized, can_broadcast(materialized)


def _with_salt_counts(
    rows: DataFrame, keys: Sequence[str], heavy: DataFrame
) -> DataFrame:
    joined = rows.join(heavy, xxhash64(*keys) == col("_hash"), "left")
    return joined.withColumn("_slices", coalesce("_slices", lit(1))).drop("_hash")


def split_skewed_rows(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split materialized rows by key into non-skewed and skewed rows (None if there is no skew)."""
    skewed_keys = find_skewed_keys(_count_by_key_hash(rows, keys), keys)
    if skewed_keys is None:
        return rows, None
    annotated = _with_salt_counts(rows, keys, skewed_keys)
    return annotated.filter("_slices = 1").drop("_slices"), annotated.filter(
        "_slices > 1"
    ).drop("_slices")


def _salt(
    split: DataFrame,
    copied: DataFrame,
    keys: Sequence[str],
    heavy: DataFrame,
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the skewed keys of ``split`` and replicate the matching rows of ``copied`` for every salt.

    The salt is a hash of the row's values, to spread a key that is read in a single partition, and of
    its partition id, to separate identical rows. Unlike a random salt, it is deterministic across
    task retries.
    """
    hashable = [
        f"`{column}`"
        for column, dtype in split.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = pmod(F.hash(spark_partition_id(), *hashable), "_slices")
    all_salts = explode(sequence(lit(0), col("_slices") - 1))
    return (
        _with_salt_counts(split, keys, heavy).withColumn(name, salt).drop("_slices"),
        _with_salt_counts(copied, keys, heavy)
        .withColumn(name, all_salts)
        .drop("_slices"),
    )


def _join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return rows.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def balanced_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    weigh: DataFrame | None = None,
    counts: DataFrame | None = None,
    many_partners: bool = False,
) -> DataFrame:
    """Join skewed ``rows`` to ``other`` on ``keys`` and the optional extra condition ``where``.

    ``other`` is broadcast if it is small enough. Otherwise the keys of ``rows`` are counted and the
    skewed ones, including null, are salted. Pass ``weigh`` to count a materialized DataFrame with the
    same key distribution instead, or ``counts`` if the ``count`` per key is already known.
    ``how`` is inner, left, left_semi or left_anti. The join keys must have the same names and types on
    both sides; wrap a key in a struct for null-safe matching.
    """
    other, is_broadcastable = measured(other)
    if is_broadcastable:
        return _join(rows, broadcast(other), keys, how, where)
    if counts is None:
        if weigh is None or not is_plain_scan(weigh):
            weigh = rows = ensure_materialized(rows)
        counts = _count_by_key_hash(weigh, keys)
    skewed_keys = find_skewed_keys(
        counts, keys, _HIGH_FANOUT_THRESHOLD if many_partners else 1
    )
    if skewed_keys is None:
        return _join(rows, other, keys, how, where)
    rows, other = _salt(rows, other, keys, skewed_keys, "_salt")
    return _join(rows, other, [*keys, "_salt"], how, where).drop("_salt")


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join rows with equal ``keys`` whose timestamps are at most ``tolerance`` apart.

    The time bucket is part of the join key, so each row is only compared with rows close in time. The
    cost scales with the number of matches rather than quadratically with the rows per key.
    """
    bucket_width = 2 * tolerance
    buckets = time_buckets(
        add_duration(right_time, -tolerance),
        add_duration(right_time, tolerance),
        bucket_width,
    )
    return balanced_join(
        left.withColumn("_block", time_bucket(left_time, bucket_width)),
        right.withColumn("_block", explode(buckets)),
        [*keys, "_block"],
        "inner",
        where=F.abs(unix_micros(left_time) - unix_micros(right_time))
        <= to_micros(tolerance),
        many_partners=True,
    ).drop("_block")


def is_valid_at(timestamp: Column) -> Column:
    """Check that ``valid_from <= timestamp < valid_to``. A null ``valid_to`` is open-ended."""
    valid_to = col("valid_to")
    return (col("valid_from") <= timestamp) & (
        valid_to.isNull() | (timestamp < valid_to)
    )


def point_in_time_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time: str,
    how: str = "left",
    *,
    weigh: DataFrame | None = None,
) -> DataFrame:
    """Join each event to every version of its ``key`` that is valid at its ``time``.

    ``how`` is left or inner. Either side may be skewed: one wallet can send most transactions, and
    one placeholder number can appear in most customer records.
    """
    is_valid = is_valid_at(col(time))
    versions, is_broadcastable = measured(versions)
    skewed_keys = (
        None
        if is_broadcastable
        else find_skewed_keys(_count_by_key_hash(versions, [key]), [key])
    )
    if skewed_keys is None:
        return balanced_join(events, versions, [key], how, where=is_valid, weigh=weigh)

    def split_by_skew(rows: DataFrame) -> list[DataFrame]:
        annotated = _with_salt_counts(rows, [key], skewed_keys)
        return [
            annotated.filter(condition).drop("_slices")
            for condition in ("_slices = 1", "_slices > 1")
        ]

    regular_events, skewed_events = split_by_skew(ensure_materialized(events))
    regular_versions, skewed_versions = split_by_skew(versions)
    salted_versions, replicated_events = _salt(
        skewed_versions, skewed_events, [key], skewed_keys, "_part"
    )
    results = [
        balanced_join(regular_events, regular_versions, [key], how, where=is_valid),
        balanced_join(
            replicated_events, salted_versions, [key, "_part"], "inner", where=is_valid
        ).drop("_part"),
    ]
    if how == "left":
        periods = skewed_versions.select(key, "valid_from", "valid_to").distinct()
        results.append(
            balanced_join(skewed_events, periods, [key], "left_anti", where=is_valid)
        )
    return union_all(results)
