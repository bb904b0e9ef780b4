"""Find candidate regions for duplicate windows in a corpus without shuffling one row per window.

A window's minimizer is the minimum hash of its anchors, the shorter k-grams it contains (Schleimer,
Wilkerson and Aiken, 2003). Identical windows share a minimizer, as do most adjacent windows. A run of
windows whose minimizer occurs nowhere else cannot contain a duplicate, so it can be pruned using a
single narrow row. All other runs remain candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count

from walletlake.llm import spans
from walletlake.llm.arrays import mark_run_starts, sliding_minimum, hash_windows
from walletlake.llm.documents import DOC_KEY
from walletlake.llm.tasks import Rows, batch_by_weight, map_partitions

_WINDOWS_AT_ONCE = 1 << 20
_POSITION_MASK = (1 << 24) - 1
_GROUP_BYTES = 8 << 20
_DOCUMENT_OVERHEAD_BYTES = 200


class MinimizerRuns(NamedTuple):
    """Runs of windows that share a minimizer, as spans of window start positions and minimizer hashes."""

    spans: np.ndarray
    buckets: np.ndarray
    holds_it_twice: np.ndarray


@dataclass(frozen=True)
class MinimizerScheme:
    """Defines windows of ``length`` symbols and anchors of ``anchor`` symbols; ``symbols`` is the tokenizer."""

    length: int
    anchor: int
    symbols: Callable[[bytes], np.ndarray]

    def __post_init__(self) -> None:
        if not 1 <= self.anchor <= self.length <= _WINDOWS_AT_ONCE:
            raise ValueError(
                f"A window of {self.length} symbols cannot have anchors of {self.anchor}."
            )

    def stretches(self, data: bytes) -> MinimizerRuns:
        symbols = self.symbols(data)
        chunk_size = _WINDOWS_AT_ONCE + self.length - 1
        chunk_starts = range(
            0, max(len(symbols) - self.length + 1, 1), _WINDOWS_AT_ONCE
        )
        chunk_runs = [
            self._stretches(symbols[start : start + chunk_size], start)
            for start in chunk_starts
        ]
        return (
            chunk_runs[0]
            if len(chunk_runs) == 1
            else MinimizerRuns(*map(np.concatenate, zip(*chunk_runs)))
        )

    def _stretches(self, symbols: np.ndarray, offset: int) -> MinimizerRuns:
        anchor_hashes = hash_windows(symbols, self.anchor)
        packed_anchors = anchor_hashes & ~_POSITION_MASK | np.arange(len(anchor_hashes))
        minimizers = sliding_minimum(packed_anchors, self.length - self.anchor + 1)
        change_points = np.flatnonzero(mark_run_starts(minimizers))
        buckets = anchor_hashes[minimizers[change_points] & _POSITION_MASK]
        run_starts = np.flatnonzero(mark_run_starts(buckets))
        run_bounds = np.append(run_starts, len(change_points))
        span_bounds = np.append(change_points, len(minimizers))[run_bounds] + offset
        return MinimizerRuns(
            spans.pack(span_bounds[:-1], span_bounds[1:]),
            buckets[run_starts],
            run_bounds[1:] - run_starts > 1,
        )


def _generate_run_rows(
    windows: MinimizerScheme, within_documents: bool, rows: Rows
) -> Iterator[tuple]:
    """Yield all minimizer runs, flagging those already known to be shared within a batch of documents.

    Only one flagged run per bucket needs to be compared with other batches. The rest are salted to avoid
    skew, so even a minimizer found in a third of all documents sends only one row per batch to the task
    handling its unsalted key.
    """
    for batch in batch_by_weight(
        rows, lambda row: len(row[2]) + _DOCUMENT_OVERHEAD_BYTES, _GROUP_BYTES
    ):
        ids, digests, texts = zip(*batch)
        doc_runs = [windows.stretches(data) for data in texts]
        doc_indices = np.repeat(
            np.arange(len(batch)), [len(runs.spans) for runs in doc_runs]
        )
        run_spans, buckets, repeats_in_run = map(np.concatenate, zip(*doc_runs))
        _, first_indices, bucket_indices = np.unique(
            buckets, return_index=True, return_inverse=True
        )
        run_indices = np.arange(len(buckets))
        origin_ids = run_indices if within_documents else doc_indices
        is_shared_bucket = np.zeros(len(first_indices), bool)
        is_shared_bucket[
            bucket_indices[
                (origin_ids != origin_ids[first_indices][bucket_indices])
                | (repeats_in_run & within_documents)
            ]
        ] = True
        is_shared_run = is_shared_bucket[bucket_indices]
        salts = np.where(
            is_shared_run & (run_indices != first_indices[bucket_indices]),
            run_indices,
            0,
        )
        yield buckets, salts, is_shared_run, np.array(ids)[doc_indices], np.array(
            digests
        )[doc_indices], run_spans


def with_shared_runs(
    texts: DataFrame, windows: MinimizerScheme, within_documents: bool
) -> DataFrame:
    """Return ``DOC_KEY``, ``data`` and candidate duplicate spans (``stretches``) for documents that have any.

    ``within_documents`` controls whether duplicates within a single document count.
    """
    texts = texts.select(*DOC_KEY, "data")
    runs = map_partitions(
        texts,
        partial(_generate_run_rows, windows, within_documents),
        "bucket bigint, salt int, settled boolean, id bigint, digest bigint, span bigint",
    )
    bucket_window = Window.partitionBy("bucket", "salt")
    if within_documents:
        has_match = count("*").over(bucket_window) > 1
    else:
        has_match = F.min("id").over(bucket_window) < F.max("id").over(bucket_window)
    shared_runs = (
        runs.withColumn("is_shared", F.max("settled").over(bucket_window) | has_match)
        .filter("is_shared")
        .groupBy(*DOC_KEY)
        .agg(collect_set("span").alias("stretches"))
    )
    return texts.join(shared_runs, DOC_KEY)
