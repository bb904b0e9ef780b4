"""Generate fraud alerts from the stream of raw transactions.

Alerts are monotonic: a new event can only add an alert or strengthen one. Each alert is appended once,
and updated metrics go to a revisions table. Reads take the minimum or maximum of each metric, so
replayed or out-of-order micro-batches are safe, and no file is ever rewritten.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, sequence, struct

from walletlake.datasets import TRANSACTIONS, build_string_schema
from walletlake.functions.times import epoch_day, add_duration
from walletlake.operators.frames import collect_distinct_days
from walletlake.operators.joins import balanced_join
from walletlake.plans.fraud.mirrors import (
    LEG_COLUMNS,
    MIRROR_WINDOW,
    select_transfer_legs,
    join_mirror_legs,
)
from walletlake.plans.fraud.velocity import (
    BURST_WINDOW,
    summarize_daily_alerts,
    filter_burst_candidates,
)
from walletlake.plans.lake import Lake
from walletlake.plans.silver.cleaning import parse_and_normalize
from walletlake.runtime import materialize
from walletlake.sources.tables import Table
from walletlake.streaming.jobs import StreamJob
from walletlake.streaming.memory import EventLog

_EVENT_TIME_COLUMN = "initiated_at"


class _EventAlerts(StreamJob):
    """Base class for alert jobs that store events by event date for comparison with later arrivals.

    ``keys`` identify an alert, and ``best`` maps each metric to the aggregate that merges its revisions.
    """

    keys: Sequence[str]
    best: Mapping[str, Callable[[str], Column]]

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        self.events = EventLog(self.folder / "events")
        self.alerts = Table(self.folder / "raised")
        self.revisions = Table(self.folder / "revised")

    @abstractmethod
    def events_in(self, transactions: DataFrame) -> DataFrame:
        """Select the events to store from typed transactions."""

    @abstractmethod
    def alerts_around(self, events: DataFrame) -> DataFrame:
        """Compute the alerts that new events may affect. The events must already be in the event log."""

    def apply(self, batch_df: DataFrame, label: str) -> None:
        if label in self.alerts.labels():
            return
        events = materialize(
            self.events_in(parse_and_normalize(batch_df, TRANSACTIONS))
        )
        self.events.add(events, _EVENT_TIME_COLUMN, label)
        alerts_df = materialize(self._strongest(self.alerts_around(events)))
        if not self.alerts.exists():
            self.alerts.append(alerts_df, label)
            return
        keys = list(self.keys)
        existing_df = self.alerts.read().join(alerts_df.select(keys), keys, "left_semi")
        existing_df = existing_df.select(*keys, struct(*self.best).alias("was"))
        comparison_df = materialize(alerts_df.join(existing_df, keys, "left"))
        revised_df = comparison_df.filter(col("was") != struct(*self.best)).drop("was")
        if not revised_df.isEmpty():
            self.revisions.append(revised_df)
        self.alerts.append(comparison_df.filter(col("was").isNull()).drop("was"), label)

    def result(self) -> DataFrame:
        """Return the current alerts with all revisions applied."""
        if not self.revisions.exists():
            return self.alerts.read()
        return self._strongest(self.alerts.read().unionByName(self.revisions.read()))

    def _strongest(self, alerts_df: DataFrame) -> DataFrame:
        return alerts_df.groupBy(*self.keys).agg(
            *[agg_fn(name).alias(name) for name, agg_fn in self.best.items()]
        )


class VelocityAlerts(_EventAlerts):
    """Maintain one alert per sender and day on which an event completes a burst."""

    name = "velocity_alerts"
    columns = ("transaction_id", "sender_msisdn", _EVENT_TIME_COLUMN)
    schema = build_string_schema(*columns)
    keys = ("sender_msisdn", "alert_date")
    best = {"first_alert_at": F.min, "alerting_events": F.max, "peak_in_window": F.max}

    def events_in(self, transactions: DataFrame) -> DataFrame:
        return transactions.select(*self.columns).dropna()

    def alerts_around(self, events: DataFrame) -> DataFrame:
        # An event affects the alerts for its own day and possibly the next. Recomputing a day
        # also requires the events from the end of the previous day.
        days = explode(
            sequence(
                epoch_day(_EVENT_TIME_COLUMN) - 1,
                epoch_day(add_duration(_EVENT_TIME_COLUMN, BURST_WINDOW)),
            )
        )
        sender_days_df = materialize(
            events.select("sender_msisdn", days.alias("day")).distinct()
        )
        history_df = self.events.on(
            collect_distinct_days(sender_days_df, "day")
        ).withColumn("day", epoch_day(_EVENT_TIME_COLUMN))
        relevant_df = balanced_join(
            history_df, sender_days_df, sender_days_df.columns, "left_semi"
        ).drop("day")
        return summarize_daily_alerts(
            filter_burst_candidates(materialize(relevant_df)).distinct()
        )


class MirrorAlerts(_EventAlerts):
    """Maintain one alert per pair of mirrored transfers, raised as soon as both legs have arrived."""

    name = "mirror_alerts"
    schema = build_string_schema("transaction_type", *LEG_COLUMNS)
    keys = ("transaction_id_a", "transaction_id_b")
    best = {"amount": F.max, "delta_seconds": F.min}

    def events_in(self, transactions: DataFrame) -> DataFrame:
        return select_transfer_legs(transactions).distinct()

    def alerts_around(self, events: DataFrame) -> DataFrame:
        days = explode(
            array(
                *[
                    epoch_day(add_duration(_EVENT_TIME_COLUMN, sign * MIRROR_WINDOW))
                    for sign in (-1, 1)
                ]
            )
        )
        return join_mirror_legs(
            events, self.events.on(collect_distinct_days(events, days))
        )
