"""Small helpers for combining and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one output row per record. Values are columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def collect_distinct_days(df: DataFrame, day_column: Column | str) -> list:
    """Collect the distinct days, ascending with null last. Dates have low cardinality, so the result is small."""
    days = [row[0] for row in df.select(day_column).distinct().collect()]
    return sorted(days, key=lambda value: (value is None, value))
