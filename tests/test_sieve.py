"""Tests that Bloom filter semi and anti joins return the same rows as regular joins."""

import pytest
from pyspark.sql.functions import col

from tests.compare import values
from walletlake.operators import sieve
from walletlake.runtime import create_small_dataframe


@pytest.mark.parametrize("blocks", [1, sieve._BLOCKS])
def test_joins_are_exact_even_with_saturated_bloom_filter(
    spark, as_if_large, monkeypatch, blocks
):
    monkeypatch.setattr(sieve, "_BLOCKS", blocks)
    keys = [*range(300), 299, None, None]
    lookup_keys = range(0, 9000, 3)
    df = create_small_dataframe(spark, [(key,) for key in keys], "key bigint")
    lookup_df = create_small_dataframe(
        spark, [(key,) for key in (*lookup_keys, 0, None)], "key bigint"
    )
    assert values(sieve.semi_join(df, lookup_df, "key"), "key") == [
        key for key in keys if key in lookup_keys
    ]
    assert values(sieve.anti_join(df, lookup_df, "key"), "key") == [
        k for k in keys if k not in lookup_keys
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        spark.range(200_000), spark.range(100_000), col("id")
    )
    assert unmatched_df.filter("id < 100000").isEmpty()
    assert 200_000 - unmatched_df.count() == candidates_df.count() < 100_100
