"""Forecast each operator's daily number of transactions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    unix_date,
    weekday,
    when,
)

from walletlake.functions.times import utc_date


def forecast_volume(
    transactions: DataFrame,
    operators: DataFrame,
    training_start: date,
    forecast_start: date,
    forecast_end: date,
) -> DataFrame:
    """Return forecast and actual daily counts from ``forecast_start`` through ``forecast_end``.

    The model is fitted on the preceding days since ``training_start``, with one level per weekday and
    one least-squares growth rate per operator. ``baseline`` is the daily mean over the training
    period. A day without transactions counts as 0.
    """
    day = col("forecast_date")
    daily_counts = transactions.groupBy(
        "operator_code", utc_date("initiated_at").alias("forecast_date")
    ).count()
    date_spine = explode(sequence(lit(training_start), lit(forecast_end))).alias(
        "forecast_date"
    )
    operator_window = Window.partitionBy("operator_code")
    weekday_window = Window.partitionBy("operator_code", weekday(day))
    training_count = col("known")
    level = col("level")
    elapsed = col("elapsed")
    growth_rate = try_divide(
        F.sum((training_count - level) * elapsed).over(operator_window),
        F.sum(when(day < forecast_start, level * elapsed * elapsed)).over(
            operator_window
        ),
    )
    forecast = coalesce(
        level * (1 + growth_rate * elapsed),
        level,
        avg(training_count).over(operator_window),
    )
    return (
        operators.select("operator_code", date_spine)
        .join(daily_counts, ["operator_code", "forecast_date"], "left")
        .withColumn("actual", coalesce("count", lit(0)))
        .withColumn("known", when(day < forecast_start, col("actual")))
        .withColumn("level", avg(training_count).over(weekday_window))
        .withColumn(
            "elapsed",
            unix_date(day)
            - avg(when(day < forecast_start, unix_date(day))).over(weekday_window),
        )
        .select(
            "operator_code",
            day,
            "actual",
            avg(training_count).over(operator_window).alias("baseline"),
            greatest(forecast, lit(0.0)).alias("forecast"),
        )
        .filter(day >= forecast_start)
    )
