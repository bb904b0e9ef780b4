"""Detect benchmark contamination in a corpus using a prefix-filtered set containment join.

Each window of a benchmark item is treated as a set of shingles. A matching document must contain all of
them, so the prefix filter (Chaudhuri, Ganti and Kaushik, 2006) needs only one shingle, ideally the rarest
in the corpus. Only occurrences of these shingles are joined. Length and positional filters (Xiao et al.,
2008) then leave a single candidate alignment, which is verified word by word.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    lit,
    shiftright,
    split,
    struct,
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
from walletlake.llm.tasks import Rows, map_partitions, apply_row_udf, stored_result
from walletlake.operators.joins import balanced_join
from walletlake.runtime import materialize

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
# Bits per shingle in the filter bitmap. The total bitmap size is clamped to the bounds below.
_BITS_PER_SHINGLE = 256
_LEAST_BITS, _MOST_BITS = 1 << 16, 1 << 28


def _words(data: bytes) -> list[bytes]:
    return data.translate(_NORMALIZATION_TABLE).split()


@dataclass(frozen=True)
class _ShingleFilter:
    """A bounded-size bitmap filter for shingles, with no false negatives and few false positives."""

    sizes: Sequence[int]
    bits: np.ndarray

    @classmethod
    def of(cls, shingles: DataFrame) -> _ShingleFilter:
        count, sizes = shingles.agg(F.count("*"), collect_set("size")).first()
        n_bits = min(
            max(1 << (count * _BITS_PER_SHINGLE).bit_length(), _LEAST_BITS), _MOST_BITS
        )
        word_index = shiftright(col("shingle").bitwiseAND(n_bits - 1), 6)
        bitmap_words = (
            shingles.groupBy(word_index)
            .agg(bit_or(expr("shiftleft(1L, int(shingle & 63))")))
            .toArrow()
        )
        bits = np.zeros(n_bits // 64, np.int64)
        bits[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
        return cls(sizes, bits)

    def passing(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions and hashes of shingles that pass the filter, for each shingle size."""
        word_hashes = hash_words(words)
        for size in self.sizes:
            hashes = hash_windows(word_hashes, size)
            positions = np.flatnonzero(
                self.bits[(hashes >> 6) & (len(self.bits) - 1)] >> (hashes & 63) & 1
            )
            yield positions, hashes[positions]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: float = 5,
    shingle_words: int = 3,
) -> DataFrame:
    """Find the word spans in each document that match a window of a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. A window is ``window_words`` consecutive words of an item,
    or the entire item if it is shorter. ``shingle_words`` affects only performance.

    Adds ``n_words``, ``n_hit``, ``hit_spans`` (word offsets), ``item_ids`` (sorted strings) and
    ``contaminated`` (at least one word and at least ``min_percent`` percent of the words match).
    Existing columns with these names are overwritten; all others are preserved.

    Null and empty texts in either input have no words. Items that share an id are listed once; items
    with a null id still match but are omitted from ``item_ids``. Each document row gets its own result
    regardless of its id, and texts are never truncated. An empty benchmark produces no matches, and
    empty ``docs`` returns no rows.
    """
    texts = pack_documents(docs)
    matches = _find_matches(texts, benchmark, window_words, shingle_words)
    with_word_counts = texts.withColumn(
        "n_words",
        apply_row_udf(lambda: lambda data: len(_words(data)), "bigint", "data"),
    )
    n_hit = coalesce("n_hit", lit(0))
    return restore_columns(
        with_word_counts.join(matches, DOC_KEY, "left"),
        n_words=col("n_words"),
        n_hit=n_hit,
        hit_spans=spans.as_structs(coalesce("spans", array())),
        item_ids=coalesce("item_ids", array()),
        contaminated=(n_hit > 0) & (100 * n_hit >= min_percent * col("n_words")),
    )


@stored_result
def _find_matches(
    texts: DataFrame, benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return ``DOC_KEY``, ``item_ids``, ``spans`` and ``n_hit`` for documents with at least one match."""
    items = benchmark.select(col("item_id").cast("string"), to_utf8_bytes("text"))
    windows = map_partitions(
        items,
        partial(_generate_item_windows, window_words),
        "item_id string, window binary",
    )
    windows = materialize(windows.distinct())
    shingles = map_partitions(
        windows.select("window").distinct(),
        partial(_generate_window_shingles, shingle_words),
        "window binary, length int, size int, offset int, shingle bigint",
    )
    prefixes = materialize(_select_rarest_shingles(materialize(shingles), texts))
    probes = map_partitions(
        texts.select(*DOC_KEY, "data"),
        partial(_generate_probes, _ShingleFilter.of(prefixes), window_words),
        "id bigint, digest bigint, n_words int, position int, lead int, shingle bigint, context binary",
    )
    matches = balanced_join(
        probes, prefixes, ["shingle"], "inner", where=_contains_window()
    )
    start = col("position") - col("offset")
    window_spans = matches.groupBy(*DOC_KEY, "window").agg(
        collect_set(spans.pack_column(start, start + col("length"))).alias("spans")
    )
    window_spans = materialize(window_spans)
    matched_items = balanced_join(
        window_spans.drop("spans"), windows, ["window"], "inner"
    )
    item_ids = matched_items.groupBy(*DOC_KEY).agg(
        array_sort(collect_set("item_id")).alias("item_ids")
    )
    doc_spans = window_spans.groupBy(*DOC_KEY).agg(
        flatten(collect_list("spans")).alias("spans")
    )
    coverage = apply_row_udf(
        lambda: _compute_coverage, "spans array<bigint>, n_hit bigint", "spans"
    )
    return (
        doc_spans.join(item_ids, DOC_KEY)
        .withColumn("cover", coverage)
        .select(*DOC_KEY, "item_ids", "cover.*")
    )


def _generate_item_windows(length: int, rows: Rows) -> Iterator[tuple]:
    for item_id, data in rows:
        if words := _words(data):
            starts = range(max(len(words) - length + 1, 1))
            yield item_id, [
                b" ".join(words[start : start + length]) for start in starts
            ]


def _generate_window_shingles(shingle_words: int, rows: Rows) -> Iterator[tuple]:
    for (window,) in rows:
        words = window.split()
        size = min(shingle_words, len(words))
        hashes = hash_windows(hash_words(words), size)
        yield window, len(words), size, np.arange(len(hashes)), hashes


def _select_rarest_shingles(shingles: DataFrame, texts: DataFrame) -> DataFrame:
    """Select the shingle with the lowest corpus frequency for each window."""
    shingle_filter = _ShingleFilter.of(shingles)

    def generate_candidate_shingles(rows: Rows) -> Iterator[tuple]:
        return (
            (hashes,)
            for (data,) in rows
            for _, hashes in shingle_filter.passing(_words(data))
        )

    frequencies = (
        map_partitions(
            texts.select("data"), generate_candidate_shingles, "shingle bigint"
        )
        .groupBy("shingle")
        .count()
    )
    sort_key = struct(coalesce("count", lit(0)), "shingle", "offset")
    return (
        balanced_join(shingles, frequencies, ["shingle"])
        .groupBy("window", "length", "size")
        .agg(F.min(sort_key).alias("rarest"))
        .select("window", "length", "size", "rarest.shingle", "rarest.offset")
    )


def _generate_probes(screen: _ShingleFilter, reach: int, rows: Rows) -> Iterator[tuple]:
    """Yield candidate prefix shingle occurrences with the surrounding words needed to verify a match."""
    for doc_id, digest, data in rows:
        words = _words(data)
        for positions, hashes in screen.passing(words):
            contexts = [
                b" ".join(words[max(pos - reach + 1, 0) : pos + reach])
                for pos in positions.tolist()
            ]
            yield doc_id, digest, len(words), positions, np.minimum(
                positions, reach - 1
            ), hashes, contexts


def _contains_window() -> Column:
    length = col("length")
    n_words = col("n_words")
    start = col("position") - col("offset")
    within_bounds = (length <= n_words) & start.between(0, n_words - length)
    context, window = (
        split(col(name).cast("string"), " ") for name in ("context", "window")
    )
    return when(
        within_bounds,
        F.slice(context, col("lead") - col("offset") + 1, length) == window,
    )


def _compute_coverage(found: np.ndarray) -> tuple[np.ndarray, int]:
    starts, ends = spans.merge(found)
    return spans.pack(starts, ends), int((ends - starts).sum())
