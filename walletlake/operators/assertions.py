"""Declarative data tests: not null, uniqueness, composite uniqueness and referential integrity.

A whole suite costs one scan per table and one large shuffle. The tested values are counted, and a
foreign key is counted in the same group as its parent key, so no join is needed and a hot key is
pre-aggregated to one row per task before the shuffle. A composite key containing a column with its own
uniqueness test uses a second scan instead, which shuffles only the rows where that column is duplicated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    replace,
    when,
)

from walletlake.operators.frames import explode_records, union_all
from walletlake.operators.joins import balanced_join
from walletlake.operators.rules import passes_rules
from walletlake.runtime import materialize, create_small_dataframe

_ASSERTION_KEY_COLUMNS = ("table_name", "column_name", "test_kind")


def _to_sql_literal(text: Column) -> Column:
    quote = lit("'")
    return coalesce(concat(quote, replace(text, quote, lit("''")), quote), lit("NULL"))


@dataclass(frozen=True)
class ColumnSelection:
    """Selected columns of a table, filtered by the SQL predicate ``where``."""

    table: str
    columns: tuple[str, ...]
    where: str = "true"

    @property
    def text(self) -> Column:
        """The value as a string. Composite keys are formatted like ``'a', NULL``, so nulls compare equal."""
        parts = [col(name).cast("string") for name in self.columns]
        return (
            parts[0]
            if len(parts) == 1
            else concat_ws(", ", *map(_to_sql_literal, parts))
        )


@dataclass(frozen=True)
class Assertion:
    """A single data test. Build it with ``not_null``, ``unique`` or ``relationship``."""

    kind: str
    subject: ColumnSelection
    parent: ColumnSelection | None = None

    @property
    def identity(self) -> tuple[str, str, str]:
        """The table, column and kind that identify the test in a report."""
        columns = self.subject.columns
        return self.subject.table, columns[0] if len(columns) == 1 else "*", self.kind

    @property
    def domain(self) -> ColumnSelection:
        """The selection the subject is grouped with for counting: its parent if any, otherwise itself."""
        return self.parent or self.subject


def not_null(table: str, column: str, where: str = "true") -> Assertion:
    """Build a test that the column has no nulls. Only the null rows are counted."""
    return Assertion(
        "not_null",
        ColumnSelection(table, (column,), f"({where}) AND `{column}` IS NULL"),
    )


def unique(table: str, *columns: str, where: str = "true") -> Assertion:
    """Build a uniqueness test for a column's non-null values, or for a composite key of several columns."""
    kind = "unique" if len(columns) == 1 else "composite_unique"
    return Assertion(kind, ColumnSelection(table, columns, where))


def relationship(
    table: str, column: str, to: str, field: str, where: str = "true"
) -> Assertion:
    """Build a test that every non-null value of the column exists in column ``field`` of table ``to``."""
    return Assertion(
        "relationships",
        ColumnSelection(table, (column,), where),
        ColumnSelection(to, (field,)),
    )


def _count_values(
    tables: Mapping[str, DataFrame],
    domains: Mapping[ColumnSelection, list[ColumnSelection]],
) -> DataFrame:
    """Return one row per domain and value, with the count for the domain's n-th selection in ``rows_<n>``."""
    entries_by_table: dict[str, list[dict]] = {}
    for domain_id, selections in enumerate(domains.values()):
        for slot, selection in enumerate(selections):
            entry = {"domain": domain_id, "slot": when(expr(selection.where), slot)}
            entries_by_table.setdefault(selection.table, []).append(
                {**entry, "value": selection.text}
            )
    slots = range(max(map(len, domains.values())))
    return (
        union_all(
            tables[name].select(explode_records(entries))
            for name, entries in entries_by_table.items()
        )
        .filter(col("slot").isNotNull())
        .groupBy("domain", "value")
        .agg(*[count_if(col("slot") == slot).alias(f"rows_{slot}") for slot in slots])
    )


def failing_values(
    tables: Mapping[str, DataFrame], suite: Sequence[Assertion]
) -> DataFrame:
    """Return one row per test and ``failing_value``, with the ``row_count`` of that value."""
    prefilter_columns = {
        test: column
        for test in suite
        if (column := _find_unique_test_column(test, suite))
    }
    failures = _count_failures(
        tables, [test for test in suite if test not in prefilter_columns]
    )
    if not prefilter_columns:
        return failures
    failure_dfs = [failures := materialize(failures)]
    for test, column in prefilter_columns.items():
        table_name = test.subject.table
        candidates = _filter_duplicate_candidates(
            tables[table_name], column, failures, unique(table_name, column)
        )
        failure_dfs.append(_count_failures({table_name: candidates}, [test]))
    return union_all(failure_dfs)


def _find_unique_test_column(test: Assertion, suite: Sequence[Assertion]) -> str | None:
    """Find a column of a composite key that has its own uniqueness test with the same row filter."""
    subject = test.subject
    columns = subject.columns if test.kind == "composite_unique" else ()
    return next(
        (
            name
            for name in columns
            if unique(subject.table, name, where=subject.where) in suite
        ),
        None,
    )


def _filter_duplicate_candidates(
    df: DataFrame, column: str, failures: DataFrame, unique_test: Assertion
) -> DataFrame:
    """Keep the rows whose ``column`` failed ``unique_test`` or is null, since that test ignores nulls."""
    matches_test = array(*_ASSERTION_KEY_COLUMNS) == lit(list(unique_test.identity))
    duplicate_values = failures.filter(matches_test).select(
        col("failing_value").alias("_value")
    )
    non_null_df = df.filter(isnotnull(column)).withColumn(
        "_value", unique_test.subject.text
    )
    duplicate_rows = balanced_join(
        non_null_df, duplicate_values, ["_value"], "left_semi"
    ).drop("_value")
    return duplicate_rows.unionByName(df.filter(isnull(column)))


def _count_failures(
    tables: Mapping[str, DataFrame], suite: Sequence[Assertion]
) -> DataFrame:
    domains = {test.domain: [test.domain] for test in suite}
    for test in suite:
        if test.subject not in domains[test.domain]:
            domains[test.domain].append(test.subject)

    is_not_null = col("value").isNotNull()
    outcomes = []
    for test in suite:
        row_count = col(f"rows_{domains[test.domain].index(test.subject)}")
        if test.kind == "not_null":
            is_failure = row_count > 0
        elif test.parent:
            is_failure = is_not_null & (row_count > 0) & (col("rows_0") == 0)
        else:
            is_failure = is_not_null & (row_count > 1)
        is_failure &= col("domain") == list(domains).index(test.domain)
        outcomes.append(
            {
                **dict(zip(_ASSERTION_KEY_COLUMNS, test.identity)),
                "row_count": row_count,
                "fails": is_failure,
            }
        )
    return (
        _count_values(tables, domains)
        .filter(
            ~passes_rules(
                {str(index): outcome["fails"] for index, outcome in enumerate(outcomes)}
            )
        )
        .select("value", explode_records(outcomes))
        .filter("fails")
        .select(
            *_ASSERTION_KEY_COLUMNS, col("value").alias("failing_value"), "row_count"
        )
    )


def verdicts(tables: Mapping[str, DataFrame], suite: Sequence[Assertion]) -> DataFrame:
    """Return one row per test, with its ``failures`` and a ``status`` of pass or fail.

    Uniqueness tests count distinct duplicated values; other tests count failing rows.
    """
    failures = failing_values(tables, suite)
    failure_count = when(col("test_kind").endswith("unique"), 1).otherwise(
        col("row_count")
    )
    all_tests = create_small_dataframe(
        failures.sparkSession,
        [(*test.identity, 0) for test in suite],
        "table_name string, column_name string, test_kind string, failures bigint",
    )
    return (
        failures.select(*_ASSERTION_KEY_COLUMNS, failure_count.alias("failures"))
        .unionByName(all_tests)
        .groupBy(*_ASSERTION_KEY_COLUMNS)
        .agg(F.sum("failures").alias("failures"))
        .withColumn("status", when(col("failures") == 0, "pass").otherwise("fail"))
    )
