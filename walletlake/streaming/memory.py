"""Event state that streaming jobs persist across micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from walletlake.functions.times import epoch_day
from walletlake.sources.folders import Folder
from walletlake.sources.tables import Table

_DAY, _WEEK = "event_day", "event_week"


class EventLog:
    """Events partitioned by event week, so that the cost of reading a day does not grow with the history."""

    def __init__(self, folder: Folder) -> None:
        self._table = Table(folder, [_WEEK], cluster=True)

    def is_new(self) -> bool:
        """Return True if no batch has been committed yet."""
        return not self._table.exists()

    def holds(self, label: str) -> bool:
        """Return whether the batch with this label has been committed."""
        return label in self._table.labels()

    def add(self, events_df: DataFrame, time_col: str, label: str) -> None:
        """Append a batch of events, partitioned by the week of ``time_col``, unless already committed."""
        if not self.holds(label):
            day = epoch_day(time_col)
            self._table.append(
                events_df.withColumns({_DAY: day, _WEEK: floor(day / 7)}), label
            )

    def on(self, days: Sequence[int | None]) -> DataFrame:
        """Read the events for the given ``epoch_day`` values. None selects events with a null timestamp."""
        weeks = {None if day is None else day // 7 for day in days}
        day_filter = col(_DAY).isin([day for day in days if day is not None])
        if None in days:
            day_filter |= col(_DAY).isNull()
        return self._table.read(weeks).filter(day_filter).drop(_DAY, _WEEK)
