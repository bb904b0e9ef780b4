"""Weight labeled texts so that each cluster of exact and near-duplicates counts once in training.

Near-duplicates are detected with MinHash (Broder, 1997). A SimHash distance threshold would miss short
texts that differ by one word.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    lit,
    size,
    xxhash64,
    zip_with,
)

from walletlake.llm.tasks import apply_row_udf
from walletlake.operators.graphs import connected_components
from walletlake.operators.joins import balanced_join
from walletlake.runtime import materialize

_SHINGLE_WORDS = 3
_BANDS, _BAND_WIDTH = 16, 4
_NUM_HASHES = _BANDS * _BAND_WIDTH
_HASH_MULTIPLIERS = np.array(
    [[xxhash.xxh32_intdigest(b"", seed) | 1] for seed in range(_NUM_HASHES)], np.uint32
)
_SHINGLE_BATCH_SIZE = 4096


def weight_near_duplicates(texts: DataFrame, label_col: str) -> DataFrame:
    """Deduplicate on ``label_col`` and ``data`` (the text as bytes), and add a ``weight`` column.

    Texts with the same label are linked if the Jaccard similarity of their word trigrams is at least
    about 0.5. Near-duplicates are not dropped; instead, the weights in each connected component sum to
    one. Neither input column may contain nulls.
    """
    deduplicated = texts.select(label_col, "data").distinct()
    signature = apply_row_udf(lambda: _minhash_signature, "array<int>", "data")
    nodes = materialize(
        deduplicated.withColumns(
            {"node": xxhash64(label_col, "data"), "signature": signature}
        )
    )
    components = connected_components(_find_lsh_edges(nodes, label_col))
    weight = (1 / coalesce("group_size", lit(1))).alias("weight")
    return nodes.join(components, "node", "left").select(label_col, "data", weight)


def _minhash_signature(data: bytes) -> np.ndarray:
    words = data.lower().split()
    shifted = (words[start:] for start in range(min(_SHINGLE_WORDS, len(words))))
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, map(b" ".join, zip(*shifted))), np.uint32
    )
    signature = np.full(_NUM_HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        signature = np.minimum(
            signature,
            (_HASH_MULTIPLIERS * hashes[start : start + _SHINGLE_BATCH_SIZE]).min(
                axis=1
            ),
        )
    return signature.view(np.int32)


def _find_lsh_edges(nodes: DataFrame, label_col: str) -> DataFrame:
    """Link each node to the lowest node ID in each of its LSH buckets, if at least half their MinHashes match.

    This keeps the number of edges linear in the bucket size rather than quadratic.
    """
    band_slices = [
        F.slice("signature", band * _BAND_WIDTH + 1, _BAND_WIDTH)
        for band in range(_BANDS)
    ]
    band_hashes = array(
        *[
            xxhash64(label_col, lit(band), values)
            for band, values in enumerate(band_slices)
        ]
    )
    bucketed_nodes = nodes.select(
        col("node").alias("source"), explode(band_hashes).alias("band")
    )
    buckets = bucketed_nodes.groupBy("band").agg(
        F.min("source").alias("target"), count("*").alias("count")
    )
    buckets = materialize(buckets.filter("count > 1"))
    pairs = balanced_join(
        bucketed_nodes, buckets, ["band"], "inner", counts=buckets.drop("target")
    )
    pairs = pairs.filter("source != target").select("source", "target").distinct()
    for endpoint in ("target", "source"):
        signatures = nodes.select(
            col("node").alias(endpoint), col("signature").alias(f"of_{endpoint}")
        )
        pairs = balanced_join(pairs, signatures, [endpoint], "inner")
    matches = array_remove(
        zip_with("of_source", "of_target", lambda left, right: left == right), False
    )
    return pairs.filter(2 * size(matches) >= _NUM_HASHES).select("source", "target")
