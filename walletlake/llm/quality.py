"""Evaluate document quality using heuristic rules and a CRF that labels lines as content or boilerplate."""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from walletlake.llm import spans
from walletlake.llm.arrays import hash_words
from walletlake.llm.chain_crf import ChainCrf
from walletlake.llm.documents import to_utf8_bytes
from walletlake.llm.tasks import Rows, map_partitions, apply_row_udf
from walletlake.runtime import materialize, scratch_scope

_SYMBOLS = "#*$%&|<>"
# Byte classes: symbol, uppercase letter, digit, sentence punctuation, other punctuation, whitespace.
_CHAR_CLASSES = {
    "s": _SYMBOLS,
    "A": string.ascii_uppercase,
    "0": string.digits,
    ".": ".,",
    "!": string.punctuation,
    " ": string.whitespace,
    # UTF-8 continuation bytes.
    "+": "".join(map(chr, range(0x80, 0xC0))),
}
_BYTE_TO_CLASS = "".join(
    next((name for name, chars in _CHAR_CLASSES.items() if chr(code) in chars), "a")
    for code in range(256)
).encode()
_N_FEATURES = 15
# Character ratios are small, so scale them up to keep regularization from over-penalizing their weights.
_SHARE_SCALE = 10
_REPEAT_WINDOW = 8
_CHAIN_LINES = 16
# During training, a line shared by at least this many distinct texts is labelled as boilerplate.
_SHARED_LINE_THRESHOLD = 5
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class _DocumentLines:
    """The non-blank lines of a document."""

    texts: list[bytes]
    words: list[list[bytes]]
    is_repeat: list[bool]

    @classmethod
    def of(cls, data: bytes) -> _DocumentLines:
        lines = [line for line in data.split(b"\n") if line.strip()]
        first_indices = {}
        is_repeat = [
            first_indices.setdefault(line, index) != index
            for index, line in enumerate(lines)
        ]
        return cls(lines, [line.split() for line in lines], is_repeat)

    def features(self) -> np.ndarray:
        rows = []
        for index, (line, words) in enumerate(zip(self.texts, self.words)):
            char_classes = line.translate(_BYTE_TO_CLASS)
            n_chars = max(_count_word_chars(char_classes), 1)
            repeat_ratio = 1 - len(set(words)) / len(words)
            rows.append(
                (
                    1,
                    min(math.log(len(words)), 5) / 2,
                    min(n_chars / len(words), 20) / 5,
                    *[
                        min(_SHARE_SCALE * char_classes.count(char_class) / n_chars, 5)
                        for char_class in b"sA0.!"
                    ],
                    repeat_ratio,
                    5 * repeat_ratio**4,
                    words[-1][-1] in b".?!",
                    len(words) < 4,
                    3 * self.is_repeat[index],
                    index == 0,
                    index == len(self.texts) - 1,
                )
            )
        return np.array(rows, float).reshape(-1, _N_FEATURES)


def _count_word_chars(char_classes: bytes) -> int:
    return len(char_classes) - char_classes.count(b" ") - char_classes.count(b"+")


def fit_line_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 4000
) -> ChainCrf:
    """Train the line classifier from document-level ``labels`` with ``doc_id`` and ``quality`` (0 or 1).

    A line is labelled as boilerplate if its document is low quality, if it duplicates an earlier line, or
    if it makes up a small part of many distinct texts. The model is fitted on up to ``sample_size``
    sequences of 16 lines from up to ``sample_size`` documents, sampled by hash. Label rows containing
    nulls are ignored, and conflicting labels resolve to low quality. With no labels, the model classifies
    every line as content.
    """
    valid_labels = labels.select(
        "doc_id", (col("quality").cast("int") == 1).alias("good")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.min("good").alias("good"))
    with scratch_scope(docs.sparkSession):
        sampled_labels = materialize(
            doc_labels.orderBy(xxhash64("doc_id")).limit(sample_size)
        )
        texts = docs.select("doc_id", to_utf8_bytes("text").alias("data")).join(
            broadcast(sampled_labels), "doc_id"
        )
        chains = map_partitions(
            texts.select("good", "data").distinct(),
            _generate_line_chains,
            "lines array<bigint>, content array<boolean>, features array<double>",
        )
        sampled_chains = (
            chains.withColumn("draw", xxhash64("*")).orderBy("draw").limit(sample_size)
        )
        sample = materialize(sampled_chains).toArrow().sort_by("draw")
    line_hashes, content_labels, features = (
        sample[name].to_numpy() for name in chains.columns
    )
    line_frequencies = Counter(
        line_hash
        for chain_hashes in line_hashes
        for line_hash in set(chain_hashes.tolist())
    )
    sequences = []
    for hashes, is_content, chain_features in zip(
        line_hashes, content_labels, features
    ):
        is_shared = np.array(
            [
                line_frequencies[line_hash] >= _SHARED_LINE_THRESHOLD
                for line_hash in hashes.tolist()
            ]
        )
        sequences.append(
            (
                chain_features.reshape(-1, _N_FEATURES),
                is_content & ~(is_shared & (is_shared.mean() <= 0.5)),
            )
        )
    return ChainCrf.fit(sequences, _N_FEATURES)


def _generate_line_chains(rows: Rows) -> Iterator[tuple]:
    for is_high_quality, data in rows:
        lines = _DocumentLines.of(data)
        columns = (
            hash_words(lines.texts),
            is_high_quality & ~np.array(lines.is_repeat, bool),
            lines.features(),
        )
        starts = range(0, len(lines.texts), _CHAIN_LINES)
        yield tuple(
            [column[start : start + _CHAIN_LINES].ravel() for start in starts]
            for column in columns
        )


def evaluate_quality(
    docs: DataFrame,
    model: ChainCrf,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Label each line as content or boilerplate and flag the documents to keep.

    Words are split on ASCII whitespace, and blank lines are skipped. Adds:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (occurrences of ``#*$%&|<>``);
    - ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words in repeated 8-grams);
    - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` percent repeated;
    - ``content_text`` (the content lines) and ``content_share`` (the fraction of words in those lines);
    - ``kept``: not ``base_failed``, and ``content_share`` is at least ``min_content_share``.

    Existing columns with these names are overwritten; all others are preserved. Null or empty texts get
    zero for all counts and ``content_share``, and are not kept. Each row is evaluated independently on
    its full text. Empty input returns no rows.
    """
    metric_schema = ", ".join(f"{name} bigint" for name in _METRIC_COLUMNS)
    metrics = apply_row_udf(
        lambda: partial(_compute_quality_metrics, model),
        f"{metric_schema}, share double, content binary",
        to_utf8_bytes("text"),
    )
    n_words = metrics["n_words"]
    base_failed = (n_words < min_words) | (
        100 * metrics["n_repeat_words"] > max_repeat_percent * n_words
    )
    return docs.withColumns(
        {
            **{name: metrics[name] for name in _METRIC_COLUMNS},
            "base_failed": base_failed,
            "content_text": metrics["content"].cast("string"),
            "content_share": metrics["share"],
            "kept": ~base_failed & (metrics["share"] >= min_content_share),
        }
    )


def _compute_quality_metrics(model: ChainCrf, data: bytes) -> tuple:
    lines = _DocumentLines.of(data)
    char_classes = data.translate(_BYTE_TO_CLASS)
    words = list(chain.from_iterable(lines.words))
    is_content = model.decode(lines.features())
    return (
        len(words),
        _count_word_chars(char_classes),
        char_classes.count(b"s"),
        sum(lines.is_repeat),
        _count_repeated_words(words),
        sum(map(len, compress(lines.words, is_content))) / max(len(words), 1),
        b"\n".join(compress(lines.texts, is_content)),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[start:] for start in range(_REPEAT_WINDOW))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    repeat_starts = np.flatnonzero(np.fromiter(map(counts.get, ngrams), np.int64) > 1)
    starts, ends = spans.merge(
        spans.pack(repeat_starts, repeat_starts + _REPEAT_WINDOW)
    )
    return int((ends - starts).sum())
