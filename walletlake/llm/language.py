"""Identify languages with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters are stored slot by slot, with one
bit per language, so three lookups and two ANDs give the bitmask of all languages that contain an n-gram.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list

from walletlake.llm.arrays import mark_run_starts, hash_windows
from walletlake.llm.documents import to_utf8_bytes
from walletlake.llm.tasks import Rows, batch_by_weight, map_partitions, apply_row_udf
from walletlake.runtime import materialize, materialize_with_count, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_NGRAM_SIZES = (2, 3, 4, 5)
# An n-gram's slot indices are three bit fields of its hash, each at most _MOST_SLOT_BITS wide.
_PROBES, _MOST_SLOT_BITS = 3, 21
_CHARACTERS_AT_ONCE = 1 << 19
_MOST_HELD_NGRAMS = 1 << 19
_BREAK, _UNSEEN = ord(" "), 0
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(int)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    ``masks[n]`` stores one byte per slot, holding the bits for ``languages[8 * n : 8 * n + 8]``.
    """

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray


class _NgramHasher:
    """Hashes character n-grams after lowercasing and collapsing each run of non-letters to one space."""

    def __init__(self) -> None:
        self._folded = np.full(sys.maxunicode + 1, _UNSEEN, np.uint32)

    def of(self, data: bytes) -> Iterator[np.ndarray]:
        """Yield n-gram hashes in bounded-size chunks, or nothing if the text has no letters."""
        code_points = np.frombuffer(
            f" {data.decode(errors='replace')} ".encode("utf-32-le"), "<u4"
        )
        symbols = self._folded.take(code_points)
        if symbols.min() == _UNSEEN:
            for char in map(chr, np.unique(code_points[symbols == _UNSEEN])):
                self._folded[ord(char)] = (
                    ord(char.lower()[0]) if char.isalpha() else _BREAK
                )
            symbols = self._folded.take(code_points)
        is_letter = symbols != _BREAK
        symbols = symbols[np.append(is_letter[:-1] | is_letter[1:], True)].astype(
            np.uint64
        )
        for start in range(0, len(symbols) - 1, _CHARACTERS_AT_ONCE):
            end = start + _CHARACTERS_AT_ONCE - 1
            yield np.concatenate(
                [
                    hash_windows(symbols[start : end + size], size)
                    for size in _NGRAM_SIZES
                ]
            )


def _compute_slot_indices(hashes: np.ndarray, slots: int) -> list[np.ndarray]:
    return [
        hashes >> (probe * _MOST_SLOT_BITS) & (slots - 1) for probe in range(_PROBES)
    ]


def fit_language_filters(
    docs: DataFrame,
    min_frequency: float = 2e-6,
    min_ratio: float = 0.2,
    slot_bits: int = _MOST_SLOT_BITS,
) -> LanguageFilters:
    """Fit a Bloom filter of ``2 ** slot_bits`` bits on the ``text`` of each non-null ``lang``.

    An n-gram is added to a language's filter if its relative frequency in that language is at least
    ``min_frequency``, which bounds the number of entries, and at least ``min_ratio`` times its highest
    relative frequency in any language, which excludes foreign-language quotations. Languages whose
    texts contain no letters are skipped. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    if not 3 <= slot_bits <= _MOST_SLOT_BITS:
        raise ValueError(f"slot_bits must lie between 3 and {_MOST_SLOT_BITS}.")
    slots = 1 << slot_bits
    labelled_docs = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), to_utf8_bytes("text")
    )
    counts = map_partitions(
        labelled_docs, _count_ngrams, "lang string, ngram bigint, count bigint"
    )
    frequency = col("share")
    with scratch_scope(docs.sparkSession):
        counts = materialize(
            counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
        )
        totals, n_languages = materialize_with_count(
            counts.groupBy("lang").agg(F.sum("count").alias("total"))
        )
        if n_languages > MAX_LANGUAGES:
            raise ValueError(
                f"There are {n_languages} languages, but filters hold {MAX_LANGUAGES} at most."
            )
        selected_ngrams = (
            counts.join(broadcast(totals), "lang")
            .withColumn("share", col("count") / col("total"))
            .filter(frequency >= min_frequency)
            .withColumn("highest", F.max(frequency).over(Window.partitionBy("ngram")))
            .filter(frequency >= min_ratio * col("highest"))
            .groupBy("lang", "total")
            .agg(collect_list("ngram").alias("ngrams"))
        )
        bits = apply_row_udf(
            lambda: partial(_build_bloom_filter, slots), "binary", "ngrams"
        ).alias("bits")
        filters = selected_ngrams.select("lang", "total", bits).collect()
    filters.sort(key=lambda row: (-row.total, row.lang))
    masks = np.zeros(((len(filters) + 7) // 8, slots), np.uint8)
    fp_rates = np.zeros(len(filters))
    for index, row in enumerate(filters):
        bitmap = np.unpackbits(np.frombuffer(row.bits, np.uint8))
        masks[index // 8] |= bitmap << (index % 8)
        fp_rates[index] = bitmap.mean() ** _PROBES
    return LanguageFilters([row.lang for row in filters], masks, fp_rates)


def _count_ngrams(rows: Rows) -> Iterator[tuple]:
    """Pre-aggregate a partition's n-gram counts by language, flushing whenever the buffer is full."""
    hasher, buffer = _NgramHasher(), {}
    chunks = ((lang, hashes) for lang, data in rows for hashes in hasher.of(data))
    for batch in batch_by_weight(
        chunks, lambda chunk: len(chunk[1]), len(_NGRAM_SIZES) * _CHARACTERS_AT_ONCE
    ):
        hashes_by_language = defaultdict(list)
        for lang, hashes in batch:
            hashes_by_language[lang].append(hashes)
        for lang, hashes in hashes_by_language.items():
            ngram_counts = np.unique(np.concatenate(hashes), return_counts=True)
            buffer[lang] = (
                _merge_counts(buffer[lang], ngram_counts)
                if lang in buffer
                else ngram_counts
            )
        if sum(len(counts) for _, counts in buffer.values()) >= _MOST_HELD_NGRAMS:
            yield from ((lang, *ngram_counts) for lang, ngram_counts in buffer.items())
            buffer = {}
    yield from ((lang, *ngram_counts) for lang, ngram_counts in buffer.items())


def _merge_counts(
    *tables: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts across tables sorted by hash. A stable sort merges the presorted runs in linear time."""
    hashes, counts = map(np.concatenate, zip(*tables))
    order = np.argsort(hashes, kind="stable")
    run_starts = np.flatnonzero(mark_run_starts(hashes[order]))
    return hashes[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _build_bloom_filter(slots: int, ngrams: np.ndarray) -> bytes:
    bitmap = np.zeros(slots, bool)
    bitmap[np.concatenate(_compute_slot_indices(ngrams, slots))] = True
    return np.packbits(bitmap).tobytes()


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add the highest-scoring language as ``lang_pred``, along with its ``score``.

    The score is the fraction of the text's n-grams found in the language's filter, corrected for false
    positives. Ties go to the language with the most training text. Existing columns with these names
    are overwritten; all others are preserved.

    Texts that are null or contain no letters get ``und`` and a score of 0, as do all texts if ``filters``
    has no languages. Each row is scored independently on its full text. Empty input returns no rows.
    """
    prediction = apply_row_udf(
        partial(_make_language_identifier, filters),
        "lang_pred string, score double",
        to_utf8_bytes("text"),
    )
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def _make_language_identifier(
    filters: LanguageFilters,
) -> Callable[[bytes], tuple[str, float]]:
    hasher = _NgramHasher()
    fp_rates = filters.false_positive_rates
    true_negative_rates = np.maximum(1 - fp_rates, 1e-9)

    def identify(data: bytes) -> tuple[str, float]:
        mask_counts = np.zeros((len(filters.masks), 256), int)
        n_ngrams = 0
        for hashes in hasher.of(data):
            probe1, probe2, probe3 = _compute_slot_indices(
                hashes, filters.masks.shape[1]
            )
            for counts, table in zip(mask_counts, filters.masks):
                language_masks = (
                    table.take(probe1) & table.take(probe2) & table.take(probe3)
                )
                counts += np.bincount(language_masks, minlength=256)
            n_ngrams += len(hashes)
        if not n_ngrams or not filters.languages:
            return UNDETERMINED, 0.0
        hits = (mask_counts @ _BYTE_TO_BITS).ravel()[: len(fp_rates)]
        scores = np.clip((hits / n_ngrams - fp_rates) / true_negative_rates, 0, 1)
        best_index = scores.argmax()
        return filters.languages[best_index], float(scores[best_index])

    return identify
