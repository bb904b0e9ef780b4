"""Track duplicates and stale versions of a transaction without rewriting its stored row.

A tally is a narrow delta row in the table's third partition, holding the ID and a ``rows_seen`` increment. For a
duplicate that is newer only by delivery date, it also holds that delivery and the timestamp of its version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from walletlake.datasets import TRANSACTIONS
from walletlake.plans.bronze.zone import LINEAGE_COLUMNS

TALLY = "tally"

_ID = TRANSACTIONS.key
_TIME = "initiated_at"
_DELIVERY = "delivery_date"


def _arrival_columns(df: DataFrame) -> list[str]:
    return [name for name in (_DELIVERY, *LINEAGE_COLUMNS) if name in df.columns]


def to_tallies(versions_df: DataFrame, is_latest: Column) -> DataFrame:
    """Convert versions that change no stored value to tally rows."""
    metadata_columns = [
        when(is_latest, col(name)).alias(name)
        for name in (_TIME, *_arrival_columns(versions_df))
    ]
    return versions_df.select(
        _ID, "rows_seen", *metadata_columns, lit(TALLY).alias("layer")
    )


def apply_tallies(records_df: DataFrame, tallies_df: DataFrame) -> DataFrame:
    """Update the ``rows_seen``, delivery date and lineage of stored records, which must have an ID."""
    arrival_columns = _arrival_columns(records_df)
    latest = col("_last")
    totals_df = tallies_df.groupBy(_ID).agg(
        F.sum("rows_seen").alias("_more"),
        F.max(struct(_TIME, *arrival_columns)).alias("_last"),
    )
    is_later = latest[_TIME].eqNullSafe(col(_TIME)) & (
        latest[_DELIVERY] > col(_DELIVERY)
    )
    updates = {
        name: when(is_later, latest[name]).otherwise(col(name))
        for name in arrival_columns
    }
    updates["rows_seen"] = col("rows_seen") + coalesce("_more", lit(0))
    return (
        records_df.join(totals_df, _ID, "left")
        .withColumns(updates)
        .select(records_df.columns)
    )
