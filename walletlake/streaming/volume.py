"""Streaming aggregation of hourly transaction volume per operator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from walletlake.datasets import TRANSACTIONS, build_string_schema
from walletlake.functions.measures import total
from walletlake.functions.parsing import as_number, as_time
from walletlake.functions.times import epoch_day, hour_start
from walletlake.operators.frames import collect_distinct_days
from walletlake.plans.lake import Lake
from walletlake.plans.vocabulary import has_status, succeeded
from walletlake.runtime import materialize
from walletlake.sources.tables import Table
from walletlake.streaming.jobs import StreamJob
from walletlake.streaming.memory import EventLog

_GROUP_KEYS = ["hour_start", "operator_code", "currency"]
_METRIC_COLUMNS = ["record_count", "failed_records", "success_amount"]


class HourlyVolume(StreamJob):
    """Aggregate records by event-time hour, counting late or redelivered records exactly once.

    Duplicates share an event time, so deduplication only checks the SHA-256 fingerprints stored for
    that day. Records without a valid timestamp are written to ``untimed``.
    """

    name = "hourly_volume"
    schema = build_string_schema(*TRANSACTIONS.columns)

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        self.totals = Table(self.folder / "totals")
        self.untimed = Table(self.folder / "untimed")
        self.seen = EventLog(self.folder / "seen")

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        if self.seen.holds(batch_label):
            return
        new_df = self._unseen(materialize(_compute_record_metrics(batch_df)))
        has_event_time = col("hour_start").isNotNull()
        if batch_label not in self.totals.labels():
            self.totals.replace(
                self._added_up(new_df.filter(has_event_time)), batch_label
            )
        if batch_label not in self.untimed.labels():
            self.untimed.append(
                new_df.filter(~has_event_time).select("untimed.*"), batch_label
            )
        # Write the fingerprints last so that a retry after a failure treats the same records as new.
        self.seen.add(
            new_df.select("fingerprint", "hour_start"), "hour_start", batch_label
        )

    def _unseen(self, records_df: DataFrame) -> DataFrame:
        if self.seen.is_new():
            return records_df
        seen_df = self.seen.on(
            collect_distinct_days(records_df, epoch_day("hour_start"))
        )
        return materialize(records_df.join(seen_df, "fingerprint", "left_anti"))

    def _added_up(self, records_df: DataFrame) -> DataFrame:
        metrics_df = records_df.select(*_GROUP_KEYS, *_METRIC_COLUMNS)
        if self.totals.exists():
            metrics_df = metrics_df.unionByName(self.totals.read())
        return metrics_df.groupBy(_GROUP_KEYS).agg(
            *[total(name).alias(name) for name in _METRIC_COLUMNS]
        )


def _compute_record_metrics(batch_df: DataFrame) -> DataFrame:
    """Compute each distinct record's fingerprint and metrics, keeping the full record if it has no event time."""
    amount = greatest(as_number(col("amount")), lit(0.0))
    return (
        batch_df.withColumn("hour_start", hour_start(as_time(col("initiated_at"))))
        .select(
            unhex(sha2(to_json(array(*TRANSACTIONS.columns)), 256)).alias(
                "fingerprint"
            ),
            *_GROUP_KEYS,
            lit(1).alias("record_count"),
            has_status("FAILED").cast("int").alias("failed_records"),
            when(succeeded(), amount).alias("success_amount"),
            when(col("hour_start").isNull(), struct(*TRANSACTIONS.columns)).alias(
                "untimed"
            ),
        )
        .distinct()
    )
