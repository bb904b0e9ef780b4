"""Group near-duplicate documents by SimHash fingerprints (Charikar, 2002), compared exactly in tiles.

A tile contains distinct fingerprints with the same popcount. Tile pairs whose popcounts differ by more
than the Hamming radius are pruned; the remaining pairs are compared using XOR and popcount.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from walletlake.llm.documents import DOC_KEY, pack_documents, restore_columns
from walletlake.llm.tasks import Rows, map_partitions, apply_row_udf, stored_result
from walletlake.operators.graphs import connected_components
from walletlake.operators.joins import balanced_join
from walletlake.runtime import (
    materialize,
    materialize_with_count,
    get_shuffle_partitions,
)

_SEED = 42
_COMPARISON_BATCH_SIZE = 1 << 16
_MAX_MATCHING_BLOCKS = 3


def assign_simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_size: int = 4096,
    pool_size: int = 1 << 15,
) -> DataFrame:
    """Add each document's ``fingerprint`` (64 bits, as a bigint) and its group's ``component_id``.

    Groups are connected components of fingerprints within Hamming distance ``max_distance``, identified
    by their smallest ``doc_id``. Existing columns with these names are overwritten; others are preserved.
    ``tile_size`` and ``pool_size`` (see ``choose_pool_masks``) only affect performance; no match is missed.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one
    shingle. Null or empty text has fingerprint zero, and tied bit votes resolve to zero. Texts are never
    truncated. Duplicate rows are preserved and share a group. A group with only null ids has a null
    ``component_id``. Empty input returns no rows.
    """
    texts = pack_documents(docs)
    groups = _compute_groups(texts, shingle_words, max_distance, tile_size, pool_size)
    return restore_columns(
        texts.join(groups, DOC_KEY),
        fingerprint=col("fingerprint"),
        component_id=col("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_size: int = 4096,
    pool_size: int = 1 << 15,
) -> DataFrame:
    """Keep exactly one row per ``assign_simhash_groups`` group: the smallest ``doc_id``, with nulls last.

    Ties between rows with the same id are broken by a hash of their values.
    """
    texts = pack_documents(docs).drop("data")
    canonical = _compute_groups(
        pack_documents(docs), shingle_words, max_distance, tile_size, pool_size
    ).filter("is_first")
    row_num = row_number().over(
        Window.partitionBy(*DOC_KEY).orderBy(xxhash64(col("row").cast("string")))
    )
    return restore_columns(
        texts.withColumn("copy", row_num)
        .filter("copy = 1")
        .join(canonical.select(*DOC_KEY), DOC_KEY)
    )


def fingerprint(data: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash, setting each bit set in over half of the shingles' XXH64 hashes."""
    words = data.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "<u8"
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(votes > len(hashes) // 2), "little", signed=True)


@stored_result
def _compute_groups(
    texts: DataFrame, shingle_words: int, radius: int, tile_size: int, pool_size: int
) -> DataFrame:
    """Return ``fingerprint``, ``component_id`` and ``is_first`` (in its group) per distinct ``DOC_KEY``."""
    fingerprint_col = apply_row_udf(
        lambda: partial(fingerprint, shingle_words=shingle_words), "bigint", "data"
    )
    members = texts.select(
        *DOC_KEY, fingerprint_col.alias("fingerprint"), col("row.doc_id").cast("bigint")
    )
    members = members.toDF(*DOC_KEY, "fingerprint", "doc_id").groupBy(
        *DOC_KEY, "fingerprint"
    )
    members = materialize(members.agg(F.min("doc_id").alias("doc_id")))
    fingerprints, count = materialize_with_count(
        members.select("fingerprint").distinct()
    )
    edges = find_near_duplicate_edges(
        fingerprints, radius, tile_size, choose_pool_masks(count, radius, pool_size)
    )
    components = connected_components(edges).select(
        col("node").alias("fingerprint"), "group_id"
    )
    assignments = balanced_join(members, components, ["fingerprint"])
    assignments = materialize(
        assignments.withColumn("group_id", coalesce("group_id", "fingerprint"))
    )
    representatives = assignments.groupBy("group_id").agg(
        F.min("doc_id").alias("component_id"), F.min(struct(*DOC_KEY)).alias("leader")
    )
    return balanced_join(assignments, representatives, ["group_id"], "inner").select(
        *DOC_KEY,
        "fingerprint",
        "component_id",
        (struct(*DOC_KEY) == col("leader")).alias("is_first"),
    )


def choose_pool_masks(num_fingerprints: int, radius: int, pool_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` bits match under at least one.

    Tiles are only compared within a pool: the fingerprints with the same masked value. Each mask combines
    blocks of bits, with more blocks available than ``radius`` bit flips can affect. Masks use just enough
    bits for pools of about ``pool_size``, so comparisons per fingerprint do not grow with the corpus and
    tiles stay well filled. A single pool is used if it needs no more comparisons than multiple masks.
    """
    mask_bits = (max(num_fingerprints - 1, 0) // pool_size).bit_length()
    if 1 << mask_bits <= radius + 1:
        return [0]
    for matching_blocks in range(1, _MAX_MATCHING_BLOCKS + 1):
        num_blocks = radius + matching_blocks
        block_bits = min(math.ceil(mask_bits / matching_blocks), 64 // num_blocks)
        if matching_blocks * block_bits >= mask_bits:
            break
    block_masks = [
        ((1 << block_bits) - 1) << (block * block_bits) for block in range(num_blocks)
    ]
    masks = sorted(set(map(sum, combinations(block_masks, matching_blocks))))
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_tiles(
    fingerprints: DataFrame, tile_size: int, masks: list[int]
) -> DataFrame:
    """Hash distinct fingerprints into tiles of about ``tile_size`` per ``pool`` and popcount (``ones``)."""
    pooled = fingerprints.withColumn(
        "mask", explode(lit(masks).cast("array<bigint>"))
    ).select(
        xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias("pool"),
        bit_count("fingerprint").alias("ones"),
        "fingerprint",
    )
    key_counts = materialize(pooled.groupBy("pool", "ones").count())
    tile = pmod(xxhash64("fingerprint"), ceil(col("count") / tile_size)).alias("tile")
    return (
        balanced_join(pooled, key_counts, ["pool", "ones"], "inner", counts=key_counts)
        .groupBy("pool", "ones", tile)
        .agg(collect_list("fingerprint").alias("prints"))
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, tile_size: int, masks: list[int]
) -> DataFrame:
    """Return edges (``source``, ``target``) connecting all distinct fingerprints within ``radius`` bits."""
    tiles = materialize(_assign_tiles(fingerprints, tile_size, masks))
    tile_key = ["pool", "ones", "tile"]
    probe_keys = tiles.select(
        "pool",
        explode(sequence("ones", col("ones") + radius)).alias("ones"),
        struct("ones", "tile").alias("visitor"),
    )
    pairs = tiles.select(*tile_key).join(probe_keys, ["pool", "ones"])
    pairs = pairs.filter(col("visitor") <= struct("ones", "tile"))
    probe_tiles = tiles.select(
        "pool", struct("ones", "tile").alias("visitor"), col("prints").alias("other")
    )
    # Tiles are small but expensive to compare, so fix the partition count to prevent AQE coalescing by size.
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    candidates = (
        pairs.join(probe_tiles, ["pool", "visitor"])
        .repartition(num_partitions, *tile_key)
        .join(tiles, tile_key)
    )
    return map_partitions(
        candidates.select("prints", "other"),
        partial(_compare_tiles, radius),
        "source bigint, target bigint",
    )


def _compare_tiles(radius: int, rows: Rows) -> Iterator[tuple]:
    """Compare each pair of tiles and yield a spanning forest of the matches instead of every edge."""
    for left, right in rows:
        step = max(_COMPARISON_BATCH_SIZE // len(right), 1)
        roots = np.arange(len(left) + len(right))
        for start in range(0, len(left), step):
            distances = np.bitwise_count(
                (left[start : start + step, None] ^ right).view(np.uint64)
            )
            if distances.min() <= radius:
                left_indices, right_indices = np.divmod(
                    np.flatnonzero(distances <= radius), len(right)
                )
                roots = _union_sets(
                    roots, left_indices + start, right_indices + len(left)
                )
        nodes = np.concatenate((left, right))
        is_non_root = nodes != nodes[roots]
        yield nodes[is_non_root], nodes[roots[is_non_root]]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find on node pairs. ``roots`` maps each node to the smallest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
