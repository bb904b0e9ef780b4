"""Write, summarize and test the star schema tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from walletlake.datasets import AGENTS, OPERATORS, TRANSACTIONS, Dataset
from walletlake.operators.assertions import not_null, relationship, unique, verdicts
from walletlake.operators.frames import union_with_label
from walletlake.plans.gold import star
from walletlake.plans.gold.snapshot import read_snapshot
from walletlake.plans.lake import Lake
from walletlake.plans.periods import CALENDAR_END, CALENDAR_START
from walletlake.runtime import map_concurrently, scratch_scope

FACT = "fact_transaction"
STAR_TABLES = ("dim_customer", "dim_agent", "dim_operator", "dim_date", FACT)
TEST_RESULTS = "gold_tests"

_IDENTIFIERS = (
    ("dim_customer", "customer_key"),
    ("dim_agent", "agent_key"),
    ("dim_agent", "agent_id"),
    ("dim_operator", "operator_key"),
    ("dim_operator", "operator_code"),
    ("dim_date", "full_date"),
    (FACT, "transaction_id"),
)

GOLD_TESTS = (
    *[
        test(table, column)
        for table, column in _IDENTIFIERS
        for test in (unique, not_null)
    ],
    not_null(FACT, "transaction_date"),
    relationship(FACT, "transaction_date", to="dim_date", field="full_date"),
    relationship(FACT, "customer_key", to="dim_customer", field="customer_key"),
    relationship(FACT, "agent_key", to="dim_agent", field="agent_key"),
    relationship(FACT, "operator_key", to="dim_operator", field="operator_key"),
    unique(FACT, *star.FACT_KEYS, "transaction_id"),
)


def register_staging_views(
    sources: Mapping[Dataset, DataFrame],
) -> dict[Dataset, DataFrame]:
    """Register cleaned datasets as ``stg_<dataset>`` temporary views, excluding lineage columns."""
    views = {dataset: df.select(*dataset.columns) for dataset, df in sources.items()}
    for dataset, view in views.items():
        view.createOrReplaceTempView(f"stg_{dataset.name}")
    return views


def build_star(
    lake: Lake,
    staging: Mapping[Dataset, DataFrame],
    date_range: tuple[date, date] = (CALENDAR_START, CALENDAR_END),
    by_day: bool = False,
) -> None:
    """Overwrite the four dimensions and the fact table. The customer snapshot must be up to date.

    All tables are written before any is published, because the old fact table does not match the new
    surrogate keys. ``by_day`` partitions the fact table by date, which costs a shuffle but enables
    partition pruning for reads and refreshes.
    """
    fact_table = lake.fact_by_day() if by_day else lake.gold(FACT)
    dimension_builders = {
        "dim_customer": lambda: star.customer_dimension(read_snapshot(lake)),
        "dim_agent": lambda: star.agent_dimension(staging[AGENTS]),
        "dim_operator": lambda: star.operator_dimension(staging[OPERATORS]),
        "dim_date": lambda: star.date_dimension(lake.spark, *date_range),
    }
    with scratch_scope(lake.spark):
        customers, agents, operators, dates = map_concurrently(
            lake.spark,
            lambda name: lake.gold(name).draft(dimension_builders[name]()),
            dimension_builders,
        )
        lookups = star.Dimensions(customers.read(), agents.read(), operators.read())
        fact = fact_table.draft(star.transaction_fact(staging[TRANSACTIONS], lookups))
    for draft in (customers, agents, operators, dates, fact):
        draft.publish()


def summarize_tables(lake: Lake) -> DataFrame:
    """Return the row count, distinct business key count and maximum surrogate key of each stored table."""

    def summarize(
        df: DataFrame, business_key: str, surrogate_key: str | None = None
    ) -> DataFrame:
        return df.agg(
            count("*").alias("row_count"),
            count_distinct(business_key).alias("business_keys"),
            F.max(surrogate_key or lit(None).cast("bigint")).alias("largest_key"),
        )

    keys_by_table = {
        "dim_customer": ("customer_id", "customer_key"),
        "dim_agent": ("agent_id", "agent_key"),
        "dim_operator": ("operator_code", "operator_key"),
        "dim_date": ("full_date",),
        FACT: ("transaction_id",),
    }
    return union_with_label(
        "table_name",
        {
            "customer_snapshot": summarize(read_snapshot(lake), "customer_id"),
            **{
                name: summarize(lake.gold(name).read(), *keys_by_table[name])
                for name in keys_by_table
            },
        },
    )


def run_tests(lake: Lake) -> DataFrame:
    """Run all data tests on the stored star schema, then write and return the results."""
    results_table = lake.report(TEST_RESULTS)
    results_table.replace(
        verdicts({name: lake.gold(name).read() for name in STAR_TABLES}, GOLD_TESTS)
    )
    return results_table.read()
