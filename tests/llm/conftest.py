from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import documents, make_edge_case_rows
from walletlake.runtime import materialize


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return materialize(documents(spark, make_edge_case_rows()).repartition(3))


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])
