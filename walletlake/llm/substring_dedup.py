"""Remove word spans that also occur in an earlier document, using a compacted De Bruijn graph.

Every k-mer of words is an edge from its first k-1 words to its last k-1 words. Repeated edges that always
occur consecutively form one nonbranching path. A self-join finds the path endpoints, their offsets locate
each path's occurrences, and the words at those offsets identify the earliest document containing it.
This lets a passage of any length be verified and removed as a single span.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
)

from walletlake.llm import spans
from walletlake.llm.arrays import hash_windows, hash_words
from walletlake.llm.documents import (
    DOC_KEY,
    pack_documents,
    restore_columns,
    to_utf8_bytes,
)
from walletlake.llm.minimizers import MinimizerScheme, with_shared_runs
from walletlake.llm.tasks import Rows, map_partitions, apply_row_udf, stored_result
from walletlake.operators.joins import balanced_join
from walletlake.runtime import materialize

# Sentinel successor for the last edge of a passage.
_DEAD_END = 0


def remove_duplicate_word_spans(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Adds ``n_words``,
    ``removed_spans`` (merged spans, as word offsets) and ``kept_text`` (the remaining words, joined by
    single spaces). Existing columns with these names are overwritten; others are preserved.

    Null text has no words, and a text shorter than a window keeps all its words. Null ids sort last.
    Rows with the same id, including duplicate rows, are not deduplicated against each other. Empty input
    returns no rows. Texts are never truncated.
    """
    texts = pack_documents(docs)
    windows = MinimizerScheme(
        window_words, window_words // 2 + 1, lambda data: hash_words(data.split())
    )
    texts_with_spans = texts.join(
        _find_duplicate_spans(texts, windows), DOC_KEY, "left"
    )
    dedup_col = apply_row_udf(
        lambda: _remove_spans,
        "words bigint, spans array<bigint>, kept binary",
        to_utf8_bytes("row.text"),
        "spans",
    )
    return restore_columns(
        texts_with_spans.withColumn("cut", dedup_col),
        n_words=col("cut.words"),
        removed_spans=spans.as_structs(col("cut.spans")),
        kept_text=col("cut.kept").cast("string"),
    )


@stored_result
def _find_duplicate_spans(texts: DataFrame, windows: MinimizerScheme) -> DataFrame:
    """Return the ``spans`` to remove, keyed by ``DOC_KEY``.

    The graph is built from the distinct candidate passages that may contain a duplicate.
    """
    occurrences = map_partitions(
        with_shared_runs(texts, windows, within_documents=False),
        partial(_extract_passages, windows.length),
        "id bigint, digest bigint, start bigint, data binary",
    )
    occurrences = materialize(occurrences)
    content_hash = unhex(sha2("data", 256)).alias("content")
    passages = materialize(
        occurrences.groupBy("data")
        .agg(
            count("*").alias("count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .select(monotonically_increasing_id().alias("passage"), content_hash, "*")
    )
    paths = _with_first_document(_find_path_occurrences(passages, windows.length))
    paths_by_passage = paths.groupBy("passage").agg(
        collect_list(struct("origin_id", "first", "end")).alias("paths")
    )
    doc_paths = balanced_join(
        occurrences.select(*DOC_KEY, "start", content_hash),
        paths_by_passage.join(passages.select("passage", "content"), "passage"),
        ["content"],
        "inner",
        counts=passages,
    )
    duplicates = doc_paths.select(*DOC_KEY, "start", inline("paths")).filter(
        col("origin_id") < col("id")
    )
    span = spans.pack_column(col("start") + col("first"), col("start") + col("end"))
    return duplicates.groupBy(*DOC_KEY).agg(collect_set(span).alias("spans"))


def _extract_passages(length: int, rows: Rows) -> Iterator[tuple]:
    for doc_id, digest, data, shared_runs in rows:
        words, (starts, ends) = data.split(), spans.merge(shared_runs)
        bounds = zip(starts.tolist(), (ends + length - 1).tolist())
        yield doc_id, digest, starts, [
            b" ".join(words[start:end]) for start, end in bounds
        ]


def _generate_edge_occurrences(length: int, rows: Rows) -> Iterator[tuple]:
    for passage_id, first_id, last_id, data in rows:
        edges = hash_windows(hash_words(data.split()), length)
        yield passage_id, first_id, last_id, np.arange(len(edges)), edges, np.append(
            edges[1:], _DEAD_END
        )


def find_repeated_edges(occurrences: DataFrame) -> DataFrame:
    """Return each ``edge`` found in multiple documents, its ``count`` and ``successor`` (null if it branches)."""
    return (
        occurrences.groupBy("edge")
        .agg(
            count("*").alias("count"),
            when(F.min("successor") == F.max("successor"), F.min("successor")).alias(
                "successor"
            ),
            (F.min("first_id") < F.max("last_id")).alias("is_repeated"),
        )
        .filter("is_repeated")
        .drop("is_repeated")
    )


def find_path_endpoints(edges: DataFrame) -> DataFrame:
    """Compact the graph to the first and last ``edge`` of each nonbranching path; ``opens`` marks the first.

    An edge merges with its only successor if their counts match, as that rules out other predecessors.
    Edges left unmatched by the self-join are the endpoints; interior edges are dropped.
    """
    is_branching = col("successor").isNull() | (col("successor") == _DEAD_END)
    # Branching edges use (edge, 0) as the join key: it never matches and avoids skew from a shared key.
    predecessors = edges.select(
        when(is_branching, col("edge")).otherwise(col("successor")).alias("edge"),
        when(is_branching, 0).otherwise(col("count")).alias("count"),
        struct("edge", "count").alias("before"),
    )
    successors = edges.select("edge", "count", lit(True).alias("exists"))
    is_path_start = col("before").isNull()
    return (
        predecessors.join(successors, ["edge", "count"], "full")
        .filter(is_path_start | col("exists").isNull())
        .select(
            coalesce("before", struct("edge", "count")).alias("end"),
            is_path_start.alias("opens"),
        )
        .select("end.*", "opens")
    )


def _find_path_occurrences(passages: DataFrame, length: int) -> DataFrame:
    """Return each path's offsets in each passage (``first``, ``end``) and its content hash (``words``)."""
    occurrences = map_partitions(
        passages.select("passage", "first_id", "last_id", "data"),
        partial(_generate_edge_occurrences, length),
        "passage bigint, first_id bigint, last_id bigint, offset bigint, edge bigint, successor bigint",
    )
    endpoints = materialize(
        find_path_endpoints(materialize(find_repeated_edges(occurrences)))
    )
    endpoint_occurrences = balanced_join(
        occurrences.select("edge", "passage", "offset"),
        endpoints.drop("count"),
        ["edge"],
        "inner",
        counts=endpoints,
    )
    endpoint_offsets = endpoint_occurrences.groupBy("passage").agg(
        collect_list(when(col("opens"), col("offset"))).alias("heads"),
        collect_list(when(~col("opens"), col("offset"))).alias("tails"),
    )
    return materialize(
        map_partitions(
            passages.select("passage", "first_id", "data").join(
                endpoint_offsets, "passage"
            ),
            partial(_read_paths, length),
            "passage bigint, first_id bigint, first bigint, end bigint, words binary",
        )
    )


def _read_paths(length: int, rows: Rows) -> Iterator[tuple]:
    """Extract and hash each path's words. Paths are edge-disjoint, so head and tail offsets alternate."""
    for passage_id, first_id, data, head_offsets, tail_offsets in rows:
        words, starts, ends = (
            data.split(),
            np.sort(head_offsets),
            np.sort(tail_offsets) + length,
        )
        path_texts = (
            b" ".join(words[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        )
        yield passage_id, first_id, starts, ends, [
            hashlib.sha256(text).digest() for text in path_texts
        ]


def _with_first_document(paths: DataFrame) -> DataFrame:
    """Add ``origin_id``, the first document with a path's exact words, guarding against edge hash collisions."""
    origins = paths.groupBy("words").agg(
        F.min("first_id").alias("origin_id"), count("*").alias("count")
    )
    origins = materialize(origins)
    return balanced_join(
        paths.drop("first_id"),
        origins.drop("count"),
        ["words"],
        "inner",
        counts=origins,
    )


def _remove_spans(data: bytes, found: np.ndarray) -> tuple[int, np.ndarray, bytes]:
    words = data.split()
    if not len(found):
        return len(words), found, b" ".join(words)
    starts, ends = spans.merge(found)
    remaining_words = chain.from_iterable(spans.outside(words, starts, ends))
    return len(words), spans.pack(starts, ends), b" ".join(remaining_words)
