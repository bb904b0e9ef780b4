"""The reporting period used by the built-in queries. Jobs take these dates as arguments."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import SparkSession

START_SETTING = "spark.walletlake.period_start"
END_SETTING = "spark.walletlake.period_end"
RUN_DATE_SETTING = "spark.walletlake.run_date"

# Defaults unless overridden in the Spark config: Q1 2026, with the run date one day after it ends.
PERIOD_START = date(2026, 1, 1)
PERIOD_END = date(2026, 3, 31)
RUN_DATE = date(2026, 4, 1)


@dataclass(frozen=True)
class Period:
    """An inclusive reporting date range and the date on which the reports run."""

    start: date = PERIOD_START
    end: date = PERIOD_END
    run_date: date = RUN_DATE

    @classmethod
    def of(cls, spark: SparkSession) -> Period:
        """Read the period from the Spark session config."""

        def get_date_setting(key: str, default: date) -> date:
            return date.fromisoformat(spark.conf.get(key, default.isoformat()))

        start = get_date_setting(START_SETTING, PERIOD_START)
        end = get_date_setting(END_SETTING, PERIOD_END)
        if end < start:
            raise ValueError(f"The period ends on {end}, before it starts on {start}.")
        return cls(
            start, end, get_date_setting(RUN_DATE_SETTING, end + timedelta(days=1))
        )

    @property
    def month_starts(self) -> list[date]:
        first_month, last_month = (
            12 * day.year + day.month - 1 for day in (self.start, self.end)
        )
        return [
            date(month // 12, month % 12 + 1, 1)
            for month in range(first_month, last_month + 1)
        ]

    @property
    def month_ends(self) -> list[date]:
        return [
            day.replace(day=monthrange(day.year, day.month)[1])
            for day in self.month_starts
        ]

    @property
    def calendar(self) -> tuple[date, date]:
        """The range of the date dimension: the period padded by a few days on each side."""
        return self.start - timedelta(days=7), self.end + timedelta(days=5)

    @property
    def first_load_end(self) -> date:
        """The last delivery date included in the initial load of the partitioned fact table."""
        return self.end - timedelta(days=16)

    @property
    def scoring_start(self) -> date:
        """The start of the last month. Risk models train on earlier data and score this month."""
        return self.month_starts[-1]

    @property
    def forecast_start(self) -> date:
        """The start of the forecast horizon, which covers the last two weeks of the period."""
        return self.end - timedelta(days=13)


CALENDAR_START, CALENDAR_END = Period().calendar
