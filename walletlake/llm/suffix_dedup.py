"""Remove long byte strings that occur more than once in the corpus, using suffix arrays.

A corpus-wide suffix array would not fit on one machine, but suffixes that share a long prefix also share
its minimizer, so they can be bucketed by minimizer. Each run of suffixes is shuffled as a segment: a single
copy of its text. Tasks sort one block of buckets at a time and compare adjacent suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, lit, struct, xxhash64

from walletlake.llm import spans
from walletlake.llm.arrays import mark_run_starts, concat_ranges
from walletlake.llm.documents import (
    DOC_KEY,
    pack_documents,
    restore_columns,
    to_utf8_bytes,
)
from walletlake.llm.minimizers import MinimizerScheme, with_shared_runs
from walletlake.llm.suffix_array import SuffixSorter
from walletlake.llm.tasks import (
    Rows,
    batch_by_weight,
    map_partitions,
    apply_row_udf,
    stored_result,
)
from walletlake.operators.frames import union_all
from walletlake.operators.joins import balanced_join
from walletlake.runtime import materialize, materialize_with_count

_NEIGHBOUR_BATCH_SIZE = 1 << 14
# Each bucket split divides the difference between the window and anchor lengths by this factor.
_REFINEMENT = 6


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, block_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never
    cross documents. Adds ``removed_spans`` (merged spans, as UTF-8 byte offsets) and ``kept_bytes``, which is
    binary because a span may split a character. Existing columns with these names are overwritten; others
    are preserved.

    Null text is treated as empty, and a text shorter than ``min_bytes`` is unchanged. Each row is a separate
    document regardless of its id, so duplicate rows count as repeats. Empty input returns no rows. A task
    sorts one to two times ``block_bytes`` at once, regardless of text length.
    """
    texts = pack_documents(docs)
    windows = MinimizerScheme(
        min_bytes, max(min_bytes // 3, 1), partial(np.frombuffer, dtype=np.uint8)
    )
    texts_with_spans = texts.join(
        _find_repeated_spans(texts, windows, block_bytes), DOC_KEY, "left"
    )
    dedup_col = apply_row_udf(
        lambda: _remove_spans,
        "spans array<bigint>, kept binary",
        to_utf8_bytes("row.text"),
        "spans",
    )
    return restore_columns(
        texts_with_spans.withColumn("cut", dedup_col),
        removed_spans=spans.as_structs(col("cut.spans")),
        kept_bytes=col("cut.kept"),
    )


@stored_result
def _find_repeated_spans(
    texts: DataFrame, windows: MinimizerScheme, block_bytes: int
) -> DataFrame:
    """Return the ``spans`` to remove, keyed by ``DOC_KEY``."""
    candidates = with_shared_runs(texts, windows, within_documents=True).withColumn(
        "count", lit(1)
    )
    runs = _find_repeated_suffixes(candidates, windows, block_bytes)
    span = spans.pack_column(col("first"), col("last") + windows.length)
    return runs.groupBy(*DOC_KEY).agg(collect_set(span).alias("spans"))


def _find_repeated_suffixes(
    texts: DataFrame, windows: MinimizerScheme, block_bytes: int
) -> DataFrame:
    """Return each text's runs of suffixes (``first`` to ``last``) whose window-length prefix is repeated.

    Each text or segment represents ``count`` copies, so duplicate segments are sorted only once. Segments
    in buckets larger than a block are split recursively using longer anchors. Recursion stops at the latest
    when the anchor covers a whole window, because a bucket then contains only duplicates.
    """
    occurrences = map_partitions(
        texts.select(*DOC_KEY, "count", "data", "stretches"),
        partial(_extract_segments, windows),
        "id bigint, digest bigint, count bigint, start bigint, bucket bigint, data binary",
    )
    occurrences = materialize(occurrences)
    segment_key = {"id": xxhash64("data"), "digest": xxhash64(lit(1), "data")}
    segments = (
        occurrences.groupBy("bucket", "data")
        .agg(F.sum("count").alias("count"))
        .withColumns(segment_key)
    )
    regular_segments = segments = materialize(segments)
    bucket_sizes = segments.groupBy("bucket").agg(
        F.sum(F.length("data")).alias("bytes")
    )
    can_split = windows.anchor < windows.length
    oversized, num_oversized = materialize_with_count(
        bucket_sizes.filter((col("bytes") > block_bytes) & can_split)
    )
    runs = []
    if num_oversized:
        regular_segments = balanced_join(segments, oversized, ["bucket"], "left_anti")
        skewed_segments = balanced_join(segments, oversized, ["bucket"], "left_semi")
        segment_texts = skewed_segments.withColumn(
            "stretches", array().cast("array<bigint>")
        )
        refined_scheme = replace(
            windows,
            anchor=windows.length - (windows.length - windows.anchor) // _REFINEMENT,
        )
        runs.append(_find_repeated_suffixes(segment_texts, refined_scheme, block_bytes))
    blocks = regular_segments.repartition("bucket").sortWithinPartitions("bucket")[
        "bucket", *DOC_KEY, "count", "data"
    ]
    sort_fn = partial(_sort_blocks, windows.length, block_bytes)
    runs.append(
        map_partitions(
            blocks, sort_fn, "id bigint, digest bigint, first bigint, last bigint"
        )
    )
    segment_sources = (
        occurrences.withColumn("holder", struct(*DOC_KEY))
        .withColumns(segment_key)
        .select("holder", "start", *DOC_KEY)
    )
    return balanced_join(
        segment_sources, union_all(runs), DOC_KEY, "inner", counts=segments
    ).select(
        "holder.*",
        *[(col("start") + col(bound)).alias(bound) for bound in ("first", "last")],
    )


def _extract_segments(windows: MinimizerScheme, rows: Rows) -> Iterator[tuple]:
    """Extract the text of the selected minimizer runs, or of all runs if none are selected.

    Runs are split so that no segment has more windows than a single anchor can cover. Only periodic text
    exceeds that limit.
    """
    max_windows = windows.length - windows.anchor + 1
    for text_id, digest, count, data, selected_spans in rows:
        runs = windows.stretches(data)
        run_indices = (
            np.searchsorted(runs.spans, np.sort(selected_spans))
            if len(selected_spans)
            else slice(None)
        )
        starts, ends = spans.unpack(runs.spans[run_indices])
        num_segments = (ends - starts - 1) // max_windows + 1
        starts = np.repeat(starts, num_segments) + max_windows * concat_ranges(
            np.zeros_like(num_segments), num_segments
        )
        ends = (
            np.minimum(starts + max_windows, np.repeat(ends, num_segments))
            + windows.length
            - 1
        )
        segments = [
            data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield text_id, digest, count, starts, np.repeat(
            runs.buckets[run_indices], num_segments
        ), segments


def _sort_blocks(length: int, block_bytes: int, rows: Rows) -> Iterator[tuple]:
    buckets = (list(bucket) for _, bucket in groupby(rows, itemgetter(0)))
    for block in batch_by_weight(
        buckets, lambda bucket: sum(len(row[-1]) for row in bucket), block_bytes
    ):
        _, *numeric_columns, segments = zip(*chain.from_iterable(block))
        ids, digests, copy_counts = map(np.array, numeric_columns)
        sizes = np.fromiter(map(len, segments), np.int64)
        starts = np.cumsum(sizes) - sizes
        suffix_counts = sizes - length + 1
        suffixes = concat_ranges(starts, suffix_counts)
        segment_indices = np.repeat(np.arange(len(segments)), suffix_counts)
        is_repeated = (
            _matches_neighbour(b"".join(segments), suffixes, length)
            | (copy_counts > 1)[segment_indices]
        )
        suffixes = suffixes[is_repeated]
        segment_indices = segment_indices[is_repeated]
        is_run_start = mark_run_starts(
            suffixes - np.arange(len(suffixes))
        ) | mark_run_starts(segment_indices)
        offsets = suffixes - starts[segment_indices]
        run_segments = segment_indices[is_run_start]
        yield ids[run_segments], digests[run_segments], offsets[is_run_start], offsets[
            np.roll(is_run_start, -1)
        ]


def _matches_neighbour(text: bytes, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the suffixes that share a ``length``-byte prefix with a suffix array neighbour."""
    prefixes = np.ndarray(len(text) - length + 1, f"S{length}", text, strides=(1,))
    has_match = np.zeros(len(text), bool)
    batch = suffixes[:0]
    for bucket in SuffixSorter(text).buckets(suffixes):
        for start in range(0, len(bucket), _NEIGHBOUR_BATCH_SIZE):
            batch = np.concatenate(
                (batch[-1:], bucket[start : start + _NEIGHBOUR_BATCH_SIZE])
            )
            duplicate_indices = np.flatnonzero(~mark_run_starts(prefixes[batch]))
            has_match[batch[duplicate_indices]] = has_match[
                batch[duplicate_indices - 1]
            ] = True
    return has_match[suffixes]


def _remove_spans(data: bytes, found: np.ndarray) -> tuple[np.ndarray, bytes]:
    if not len(found):
        return found, data
    starts, ends = spans.merge(found)
    return spans.pack(starts, ends), b"".join(spans.outside(data, starts, ends))
