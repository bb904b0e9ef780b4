"""Graph algorithms on edge lists with the columns ``source`` and ``target``.

No step collects a node's neighbours in a single task, so any degree skew is tolerated.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from walletlake.functions.measures import total
from walletlake.operators.frames import explode_records
from walletlake.operators.joins import balanced_join
from walletlake.runtime import (
    materialize,
    ensure_materialized,
    rows_per_slice,
    get_shuffle_partitions,
    create_small_dataframe,
)

# The triangle search ranks all nodes up to this degree as if they had the same degree.
_SMALL_DEGREE = 16
# PageRank checkpoints its scores at this interval, which limits the iterations lost to a failure.
_CHECKPOINT_INTERVAL = 5
# The id of the virtual node that redistributes the PageRank score of dangling nodes.
_DANGLING_POOL_NODE = -1


def build_shared_token_edges(node_tokens: DataFrame) -> DataFrame:
    """Build an edge from every ``node`` to the smallest node with the same ``token``.

    This gives the same connected components as linking all pairs, with one edge per row.
    """
    node_tokens = ensure_materialized(node_tokens)
    shared_tokens = (
        node_tokens.groupBy("token")
        .agg(F.min("node").alias("target"), F.max("node").alias("last"))
        .filter(col("target") != col("last"))
        .drop("last")
    )
    joined = balanced_join(node_tokens, shared_tokens, ["token"], "inner")
    return joined.select(col("node").alias("source"), "target")


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    non_loop_edges = edges.filter(col("source") != col("target"))
    return (
        non_loop_edges.select(least(*endpoints), greatest(*endpoints))
        .toDF(*endpoints)
        .distinct()
    )


def _choose_leaders(edges: DataFrame, level: int) -> DataFrame:
    """Assign each node a leader: the lowest-ranked node among itself and its neighbours.

    The first level ranks by node id, which contracts the star graphs from ``build_shared_token_edges``
    in one step. Each later level ranks by a different hash, so a long chain shrinks by a constant
    factor regardless of its node ids.
    """

    def rank(column: str) -> Column:
        priority = xxhash64(column, lit(level)) if level else lit(0)
        return struct(priority.alias("draw"), col(column).alias("node"))

    min_rank = least(rank("source"), rank("target")).alias("first")
    endpoints = edges.select(min_rank, explode(array("source", "target")).alias("node"))
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("leader"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its component's ``group_id`` (smallest node) and ``group_size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): nodes are merged into leaders until
    no edges remain. This takes a logarithmic number of levels, each on a smaller graph.
    """
    edges = materialize(_to_undirected(edges))
    levels: list[DataFrame] = []
    while not levels or not edges.isEmpty():
        leaders = materialize(_choose_leaders(edges, len(levels)))
        merged = edges
        for endpoint in ("source", "target"):
            merged = balanced_join(
                merged,
                leaders.toDF(endpoint, "leader"),
                [endpoint],
                "inner",
                weigh=edges,
            )
            merged = merged.withColumn(endpoint, col("leader")).drop("leader")
        edges = materialize(_to_undirected(merged))
        levels.append(leaders)

    roots = levels.pop().toDF("node", "root")
    for leaders in reversed(levels):
        joined = balanced_join(leaders, roots.toDF("leader", "root"), ["leader"])
        roots = joined.select("node", coalesce("root", "leader").alias("root"))
    roots = ensure_materialized(roots)
    components = roots.groupBy("root").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return balanced_join(roots, components, ["root"], "inner").drop("root")


def find_directed_triangles(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the cycles ``source`` -> ``target`` -> ``third`` among distinct edges with equal ``keys``.

    Each cycle is returned once per edge. Paths are only built through the lowest-degree node of the
    three, which avoids joining a hub's incoming edges to its outgoing edges. In a dense subgraph even
    that node has a high degree, so its paths are split across several tasks.
    """
    edges = ensure_materialized(edges)
    endpoints = edges.select(*keys, explode(array("source", "target")).alias("node"))
    hubs = materialize(
        endpoints.groupBy(*keys, "node").count().filter(col("count") > _SMALL_DEGREE)
    )
    ranked, rank = edges, {}
    for endpoint in ("source", "target"):
        degrees = hubs.toDF(*keys, endpoint, f"{endpoint}_degree")
        ranked = balanced_join(ranked, degrees, [*keys, endpoint], weigh=edges)
        degree = coalesce(f"{endpoint}_degree", lit(0))
        rank[endpoint] = struct(degree.alias("degree"), col(endpoint).alias("node"))

    def rename_endpoints(df: DataFrame, source: str, target: str) -> DataFrame:
        return df.select(
            *keys, col("source").alias(source), col("target").alias(target)
        )

    incoming = rename_endpoints(
        ranked.filter(rank["source"] > rank["target"]), "a", "b"
    )
    outgoing = rename_endpoints(
        ranked.filter(rank["source"] < rank["target"]), "b", "c"
    )
    is_open_path = col("a") != col("c")
    paths = balanced_join(
        incoming,
        outgoing,
        [*keys, "b"],
        "inner",
        where=is_open_path,
        many_partners=True,
    )
    cycles = balanced_join(
        paths, rename_endpoints(edges, "c", "a"), [*keys, "c", "a"], "left_semi"
    )
    rotations = explode_records(
        dict(zip(("source", "target", "third"), map(col, nodes)))
        for nodes in ("abc", "bca", "cab")
    )
    return cycles.select(*keys, rotations)


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``node``, ``score``, ``in_degree`` and ``out_degree`` for distinct edges with ``weight``.

    Dangling nodes (those without outgoing edges) distribute their score over all nodes. The edges are
    partitioned once, with high-degree nodes salted, so each iteration shuffles only the scores.
    """
    edges = ensure_materialized(edges)
    nodes = materialize(_compute_degrees(edges))
    num_nodes, num_dangling = nodes.agg(
        count("*"), count_if(col("out_degree") == 0)
    ).first()
    num_nodes = max(num_nodes, 1)
    pool_slices = math.ceil(num_nodes / rows_per_slice(edges.sparkSession))
    initial_score = 1 / num_nodes
    pool = create_small_dataframe(
        edges.sparkSession,
        [(_DANGLING_POOL_NODE, pool_slices, num_dangling * initial_score)],
        "id bigint, slices bigint, score double",
    )
    scores = nodes.select(
        "id", "slices", lit(initial_score).alias("score")
    ).unionByName(pool)
    keys = ["id", "slice"] if pool_slices > 1 else ["id"]
    transitions = materialize(
        _build_transitions(edges, nodes, scores, pool_slices, damping)
    )
    transitions = transitions.repartition(
        get_shuffle_partitions(edges.sparkSession), *keys
    ).sortWithinPartitions(keys)
    all_slices = explode(sequence(lit(0), col("slices") - 1))
    transitions.persist()
    try:
        for iteration in range(1, iterations + 1):
            scores = (
                scores.withColumn("slice", all_slices)
                .join(transitions.hint("merge"), keys)
                .groupBy(col("to_id").alias("id"))
                .agg(
                    F.max("to_slices").alias("slices"),
                    F.sum(damping * col("score") * col("share") + col("base")).alias(
                        "score"
                    ),
                )
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores)
    finally:
        transitions.unpersist()
    return nodes.join(scores, "id").select("node", "score", "in_degree", "out_degree")


def _compute_degrees(edges: DataFrame) -> DataFrame:
    is_outgoing = col("outgoing")
    endpoints = explode_records(
        {"node": col(end), "outgoing": end == "source"} for end in ("source", "target")
    )
    num_slices = greatest(
        ceil(col("out_degree") / rows_per_slice(edges.sparkSession)), lit(1)
    )
    return (
        edges.select("weight", endpoints)
        .groupBy("node")
        .agg(
            count_if(~is_outgoing).alias("in_degree"),
            count_if(is_outgoing).alias("out_degree"),
            total("weight", is_outgoing).alias("out_weight"),
        )
        .withColumns({"id": monotonically_increasing_id(), "slices": num_slices})
    )


def _build_transitions(
    edges: DataFrame,
    nodes: DataFrame,
    initial_scores: DataFrame,
    pool_slices: int,
    damping: float,
) -> DataFrame:
    """Build the transitions: the ``share`` of its score and the fixed ``base`` one node sends to another.

    The pool node holds the total score of the dangling nodes. It receives a copy of every contribution
    to them and redistributes its score in proportion to ``initial_scores``, which avoids a global sum
    in each iteration.
    """
    sources = nodes.select(col("node").alias("source"), "id", "slices", "out_weight")
    targets = nodes.select("node", "id", "slices", col("out_degree") == 0)
    targets = targets.toDF("target", "target_id", "target_slices", "is_dead_end")
    joined = balanced_join(edges, sources, ["source"], "inner")
    joined = balanced_join(joined, targets, ["target"], "inner", weigh=edges)
    destinations = explode_records(
        [
            {
                "to_id": col("target_id"),
                "to_slices": col("target_slices"),
                "applies": True,
            },
            {
                "to_id": _DANGLING_POOL_NODE,
                "to_slices": pool_slices,
                "applies": col("is_dead_end"),
            },
        ]
    )
    node_transitions = joined.select(
        "id",
        pmod(xxhash64("target_id"), "slices").alias("slice"),
        destinations,
        (col("weight") / col("out_weight")).alias("share"),
        lit(0.0).alias("base"),
    )
    pool_transitions = initial_scores.toDF("to_id", "to_slices", "share").withColumns(
        {
            "id": lit(_DANGLING_POOL_NODE),
            "slice": pmod(xxhash64("to_id"), lit(pool_slices)),
            "base": (1 - damping) * col("share"),
        }
    )
    return (
        node_transitions.filter("applies").drop("applies").unionByName(pool_transitions)
    )
