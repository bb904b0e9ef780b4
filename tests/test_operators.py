"""Compare the generic operators with brute-force results, using skewed inputs and large-data query plans."""

import random
import statistics
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    nullif,
    spark_partition_id,
)

from tests.compare import assert_tables_equal, values_by_key, values
from tests.conditions import collect_with_shuffle_loss
from walletlake.operators import assertions, graphs, joins, ordered
from walletlake.operators.dedup import keep_latest, keep_latest_with_aggregates
from walletlake.operators.windows import sliding_totals
from walletlake.runtime import create_small_dataframe

pytestmark = pytest.mark.usefixtures("as_if_large")

EPOCH = datetime(1970, 1, 1)
_rng = random.Random(11)
# About half of the events share one hot key. Timestamps fall before and after the epoch and often tie.
EVENTS = [
    (
        index,
        _rng.choice(["hot"] * 4 + ["a", "b", "c", None]),
        EPOCH + timedelta(seconds=second),
        second % 7,
    )
    for index, second in enumerate(_rng.choices(range(-100, 100), k=400))
]


@pytest.fixture
def events(spark):
    return create_small_dataframe(
        spark, EVENTS, "id int, key string, at timestamp, value int"
    )


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        values(df.withColumn("task", spark_partition_id()), "task")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_dedup_keeps_latest_version_and_breaks_ties_by_smallest_values(spark):
    versions = [
        (1, None, "a"),
        (1, 5, None),
        (1, 5, "c"),
        (1, 5, "b"),
        (1, 4, "a"),
        (2, None, None),
    ]
    for rows in (versions, versions[::-1] * 2):
        latest_df = keep_latest(
            create_small_dataframe(spark, rows, "id int, day int, note string"),
            ["id"],
            ["day"],
        )
        assert values(latest_df, "id", "day", "note") == [(1, 5, "b"), (2, None, None)]


def test_dedup_aggregates_include_superseded_versions(spark):
    df = create_small_dataframe(
        spark,
        [(1, 1, 10), (1, 2, 5), (1, 2, 5), (2, 1, 7)],
        "id int, day int, seen bigint",
    )
    latest_df = keep_latest_with_aggregates(df, ["id"], ["day"], seen=F.sum)
    assert values(latest_df, "id", "day", "seen") == [(1, 2, 20), (2, 1, 7)]


def test_row_numbers_are_contiguous_across_chunks(events):
    numbered_df = ordered.with_row_number(events, ["value", "id"], "number")
    expected = sorted(EVENTS, key=lambda event: (event[3], event[0]))
    assert values(numbered_df, "number", "id") == [
        (number, event[0]) for number, event in enumerate(expected, start=1)
    ]


def test_previous_row_lookup_crosses_chunks_but_not_groups(events):
    expected = {}
    for key in {event[1] for event in EVENTS}:
        ids = [event[0] for event in EVENTS if event[1] == key]
        expected.update(zip(ids, [None, *ids]))
    lagged_df = ordered.with_previous(events, ["key"], ["id"], ["id"])
    assert (
        values_by_key(
            lagged_df.withColumn("before", col("previous.id")), "id", "before"
        )
        == expected
    )


def test_running_totals_accumulate_across_chunks_within_group(events):
    expected = []
    for key in {event[1] for event in EVENTS}:
        ids, _, _, amounts = zip(*(event for event in EVENTS if event[1] == key))
        expected += [
            (event_id, cumsum, sum(amounts))
            for event_id, cumsum in zip(ids, accumulate(amounts))
        ]
    totals_df = ordered.with_running_totals(events, ["key"], ["id"], ["value"])
    assert values(totals_df, "id", "running_value", "total_value") == sorted(expected)


def test_medians_are_exact(events):
    ids_by_key = {
        key: [event[0] for event in EVENTS if event[1] == key] for _, key, *_ in EVENTS
    }
    expected = {key: statistics.median(ids) for key, ids in ids_by_key.items()}
    assert (
        values_by_key(ordered.exact_median(events, ["key"], "id"), "key", "median")
        == expected
    )


@pytest.mark.parametrize(("before", "after"), [(0, 5), (5, 0), (2, 3)])
def test_sliding_window_bounds_are_inclusive(events, before, after):
    window_bounds = {
        "before": timedelta(seconds=before),
        "after": timedelta(seconds=after),
    }
    totals_df = sliding_totals(
        events, ["key"], "at", {"rows": count("*")}, **window_bounds
    )
    expected = {
        (
            key,
            ts,
            sum(
                k == key and -before <= (t - ts).total_seconds() <= after
                for _, k, t, _ in EVENTS
            ),
        )
        for _, key, ts, _ in EVENTS
    }
    assert Counter(values(totals_df, "key", "at", "rows_in_window")) == Counter(
        expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, events, how):
    right_df = create_small_dataframe(
        spark, [("hot", 2), ("hot", 5), ("a", 3), (None, 0)], "key string, least int"
    )
    meets_minimum = col("value") >= col("least")
    expected_df = events.join(
        right_df, (events["key"] == right_df["key"]) & meets_minimum, how
    ).drop(right_df["key"])
    assert_tables_equal(
        joins.balanced_join(events, right_df, ["key"], how, where=meets_minimum),
        expected_df,
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    left_df = spark.range(4000, numPartitions=40).select(
        greatest(col("id"), lit(3900)).alias("key")
    )
    right_df = spark.range(4000).toDF("key")
    assert max_partition_share(left_df.join(right_df, "key")) > 0.9
    assert max_partition_share(joins.balanced_join(left_df, right_df, ["key"])) < 0.35


def test_salted_join_distributes_hot_key_from_single_input_partition(spark):
    left_df = spark.range(4000, numPartitions=1).withColumn(
        "key", greatest(col("id"), lit(3900))
    )
    assert (
        max_partition_share(
            joins.balanced_join(left_df, spark.range(4000).toDF("key"), ["key"])
        )
        < 0.35
    )


def test_all_skewed_keys_are_salted_when_broadcast_limit_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MOST_BROADCAST_KEYS", 2)
    left_df = spark.range(1000).withColumn("key", col("id") % 50)
    right_df = spark.range(50).toDF("key")
    assert joins.find_skewed_keys(left_df.groupBy("key").count(), ["key"]).count() == 50
    assert_tables_equal(
        joins.balanced_join(left_df, right_df, ["key"], "inner"), left_df
    )


def test_salted_join_does_not_drop_or_duplicate_rows_on_task_retry(spark):
    left_df = spark.range(0, 400, 1, 16).withColumn("key", lit("hot"))
    joined_df = joins.balanced_join(
        left_df,
        create_small_dataframe(spark, [("hot", 1)], "key string, found int"),
        ["key"],
    )
    assert sorted(collect_with_shuffle_loss(joined_df)) == [
        (index, "hot", 1) for index in range(400)
    ]


def test_band_join_returns_each_pair_in_range_once(events):
    right_df = events.select(
        col("id").alias("other_id"), "key", col("at").alias("other_at")
    )
    pairs_df = joins.band_join(
        events, right_df, ["key"], "at", "other_at", timedelta(seconds=3)
    )
    assert values(pairs_df, "id", "other_id") == [
        (left_id, right_id)
        for left_id, left_key, left_ts, _ in EVENTS
        for right_id, right_key, right_ts, _ in EVENTS
        if left_key
        and left_key == right_key
        and abs(left_ts - right_ts) <= timedelta(seconds=3)
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_point_in_time_join_with_both_sides_skewed(spark, events, how):
    def make_version(number, key, start, end):
        return (
            number,
            key,
            EPOCH + timedelta(seconds=start),
            end and EPOCH + timedelta(seconds=end),
        )

    hot_versions = [
        make_version(number, "hot", 3 * number - 50, 3 * number - 40)
        for number in range(30)
    ]
    versions_df = create_small_dataframe(
        spark,
        [
            *hot_versions,
            make_version(30, "a", -20, 10),
            make_version(31, "a", 10, None),
            make_version(32, None, -100, None),
        ],
        "number int, key string, valid_from timestamp, valid_to timestamp",
    )
    is_effective = expr("valid_from <= at and (at < valid_to or valid_to is null)")
    expected_df = events.join(
        versions_df, (events["key"] == versions_df["key"]) & is_effective, how
    ).drop(versions_df["key"])
    assert_tables_equal(
        joins.point_in_time_join(events, versions_df, "key", "at", how), expected_df
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(node, node + 1) for node in range(199)]
    star = [(500, leaf) for leaf in range(300, 400)]
    edges_df = create_small_dataframe(
        spark,
        [*chain, *star, (701, 700), (700, 701), (900, 900)],
        "source int, target int",
    )
    expected = [(node, 0, 200) for node in range(200)]
    expected += [(node, 300, 101) for node in (*range(300, 400), 500)] + [
        (700, 700, 2),
        (701, 700, 2),
    ]
    assert (
        values(graphs.connected_components(edges_df), "node", "group_id", "group_size")
        == expected
    )


def test_directed_triangles_with_high_degree_nodes(spark):
    rng = random.Random(5)
    edges = {
        pair
        for pair in permutations(range(30), 2)
        if rng.random() < (0.8 if min(pair) < 2 else 0.08)
    }
    daily_edges = [(0, *edge) for edge in edges] + [(1, 0, 1), (1, 1, 2), (2, 2, 0)]
    triangles_df = graphs.find_directed_triangles(
        create_small_dataframe(spark, daily_edges, "day int, source int, target int"),
        ["day"],
    )
    expected = [
        (a, b, c)
        for a, b, c in permutations(range(30), 3)
        if {(a, b), (b, c), (c, a)} <= edges
    ]
    assert values(triangles_df, "source", "target", "third") == expected


def test_triangle_path_join_is_salted_for_dense_graph(spark):
    edges_df = create_small_dataframe(
        spark, permutations(range(12), 2), "source int, target int"
    )
    salted_keys, original_salt = [], joins._salt
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            joins,
            "_salt",
            lambda *args: salted_keys.append(args[2]) or original_salt(*args),
        )
        triangles_df = graphs.find_directed_triangles(edges_df, [])
    assert ["b"] in salted_keys
    assert values(triangles_df, "source", "target", "third") == list(
        permutations(range(12), 3)
    )


def test_page_rank_with_hub_and_dangling_nodes(spark):
    num_nodes = 25
    edges = [(0, node, node) for node in range(1, num_nodes)] + [
        (node, node // 3, 1) for node in range(1, 12)
    ]
    out_weights = {
        node: sum(weight for source, _, weight in edges if source == node)
        for node in range(num_nodes)
    }
    scores = dict.fromkeys(range(num_nodes), 1 / num_nodes)
    for _ in range(6):
        contributions = dict.fromkeys(
            scores,
            sum(scores[node] for node in scores if not out_weights[node]) / num_nodes,
        )
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / num_nodes + 0.85 * contributions[node] for node in scores
        }
    ranked_df = graphs.page_rank(
        create_small_dataframe(spark, edges, "source int, target int, weight int"),
        iterations=6,
    )
    assert values_by_key(ranked_df, "node", "score") == pytest.approx(scores, rel=1e-12)


def test_data_tests_count_failing_rows_or_values_by_test_kind(spark):
    child_rows = [(1, 7), (1, 7), (1, 8), (None, None), (None, None), (2, 9), (3, 9)]
    tables = {
        "child": create_small_dataframe(spark, child_rows, "id int, parent_id int"),
        "parent": create_small_dataframe(spark, [(7,), (8,), (None,)], "id int"),
    }
    suite = [
        assertions.not_null("child", "id"),
        assertions.unique("child", "id"),
        assertions.unique("child", "id", "parent_id"),
        assertions.relationship("child", "parent_id", to="parent", field="id"),
        assertions.relationship(
            "child", "id", to="parent", field="id", where="parent_id = 8"
        ),
        assertions.unique("parent", "id"),
    ]
    report_df = assertions.verdicts(tables, suite)
    assert values(report_df, *report_df.columns) == [
        ("child", "*", "composite_unique", 2, "fail"),
        ("child", "id", "not_null", 2, "fail"),
        ("child", "id", "relationships", 1, "fail"),
        ("child", "id", "unique", 1, "fail"),
        ("child", "parent_id", "relationships", 2, "fail"),
        ("parent", "id", "unique", 0, "pass"),
    ]


def test_composite_unique_failures_are_unchanged_by_single_column_prefilter(events):
    tables = {
        "events": events.withColumn("id", nullif(least("id", col("id") % 300), lit(7)))
    }
    tables["events"] = tables["events"].unionByName(
        tables["events"].filter("id IS NULL")
    )
    composite_test = assertions.unique("events", "key", "id")
    standalone_df = assertions.failing_values(tables, [composite_test])
    prefiltered_df = assertions.failing_values(
        tables, [composite_test, assertions.unique("events", "id")]
    )
    assert {
        value.endswith("NULL") for value in values(standalone_df, "failing_value")
    } == {True, False}
    assert_tables_equal(
        prefiltered_df.filter("test_kind = 'composite_unique'"), standalone_df
    )
