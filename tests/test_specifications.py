"""Tests that each query's result matches its SQL specification."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.compare import assert_tables_equal, run_spec
from tests.conditions import large_data_plans
from walletlake.datasets import DATASETS
from walletlake.plans.bronze.zone import BronzeZone
from walletlake.plans.gold.build import build_star
from walletlake.plans.gold.snapshot import snapshot_extracts
from walletlake.plans.lake import Lake
from walletlake.plans.layers import Layers
from walletlake.plans.periods import RUN_DATE
from walletlake.plans.silver.build import build_silver, read_silver
from walletlake.queries import all_queries
from walletlake.specs import has_spec

QUERIES = all_queries()
QUERIES_WITH_SPECS = [name for name in QUERIES if has_spec(name)]
STORED_TABLE_QUERIES = [
    "agent_monthly_ranking",
    "amounts_in_xof",
    "customer_activity_summary",
    "fact_anomaly",
    "fact_grain_conflicts",
    "fact_key_coverage",
    "rejection_reason_summary",
]


def submit_selected_queries(
    request, spark, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Run the queries of selected tests that use this fixture concurrently, as each uses only one core."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def on_sample(request, spark, sample_tables):
    yield from submit_selected_queries(request, spark, sample_tables)


@pytest.fixture(scope="class")
def on_awkward(request, spark, awkward_tables):
    with large_data_plans(spark):
        yield from submit_selected_queries(request, spark, awkward_tables)


@pytest.fixture(scope="class")
def on_lake(request, spark, awkward_tables):
    """Build and query a lake from the edge-case tables. The lake contains none of the source tables."""
    layers = Layers(spark, awkward_tables)
    lake = Lake.scratch(spark)
    BronzeZone(lake.bronze).ingest(layers.deliveries.landing_files())
    build_silver(lake, layers.raw, RUN_DATE)
    snapshot_extracts(lake, layers.deliveries.customer_extracts(), RUN_DATE)
    build_star(
        lake, {dataset: read_silver(lake, dataset) for dataset in DATASETS}, by_day=True
    )
    yield from submit_selected_queries(request, spark, lake.root.path)


@pytest.fixture(scope="class")
def on_empty(request, spark, empty_tables):
    yield from submit_selected_queries(request, spark, empty_tables)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []


class TestSampleTables:
    @pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
    def test_result(self, on_sample, sample_tables, name):
        assert_tables_equal(on_sample[name].result(), run_spec(sample_tables, name))


class TestAwkwardTablesWithThePlansForLargeData:
    @pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
    def test_result(self, on_awkward, awkward_tables, name):
        expected = run_spec(awkward_tables, name)
        assert expected.num_rows, "the tables should give every query something to find"
        assert_tables_equal(on_awkward[name].result(), expected)


class TestStoredLake:
    @pytest.mark.parametrize("name", STORED_TABLE_QUERIES)
    def test_result(self, on_lake, awkward_tables, name):
        assert_tables_equal(on_lake[name].result(), run_spec(awkward_tables, name))


class TestEmptyTables:
    @pytest.mark.parametrize("name", QUERIES)
    def test_result(self, on_empty, empty_tables, name):
        result = on_empty[name].result()
        if has_spec(name):
            assert_tables_equal(result, run_spec(empty_tables, name))
        elif name == "approx_column_cardinality":
            assert result["distinct_estimate"].to_pylist() == [0] * 49
        elif name == "landing_profile":
            assert result.num_rows == 69 and not any(result["found"].to_pylist())
        elif name == "warehouse_catalog":
            assert sorted(result["rows_after"].to_pylist()) == [0] * 18 + [102]
        else:
            assert result.num_rows == 0
