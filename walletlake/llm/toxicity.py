"""Score toxicity by compression distance to toxic and to ordinary text.

Each window of a text is compressed with two zstandard dictionaries. Its margin is the number of bytes
that the toxic dictionary saves over the ordinary one, and a text is toxic if enough windows have a large
margin. Abuse is mostly a few words in ordinary prose, which has two consequences. First, a window is one
word, since noise would dominate the margin of a longer one. Second, the dictionaries are built from
discriminative windows: zstandard's own trainer keeps frequent content, which is the same in both classes.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide

from walletlake.llm.copies import weight_near_duplicates
from walletlake.llm.documents import to_utf8_bytes
from walletlake.llm.tasks import (
    Rows,
    batch_by_weight,
    map_partitions,
    apply_row_udf,
    stored_result,
)
from walletlake.operators.joins import balanced_join
from walletlake.runtime import materialize, scratch_scope

_WINDOW_BYTES = 32
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)
# Delimiters around a window make one full match cheaper than two partial ones, and let short words match.
_OPEN, _CLOSE = b"<(", b")>"
# Zstandard stores an input raw unless it saves a few bytes, and never matches at the very end.
_FILLER, _DICTIONARY_END = bytes(24), b"\x01" * 8
_LEVEL, _LEAST_MATCH = 6, 6
_WINDOW_CACHE_SIZE = 1 << 19
_COUNT_BATCH_BYTES = 16 << 20
_DECIMALS = 6

_CANDIDATES_PER_SLOT = 5
_VOTES_PER_TEXT = 2
# At or above this Wilson lower bound, a text containing the window is more likely toxic than not.
_CONFIDENCE_THRESHOLD = 0.5
_CANDIDATE_MARGINS = np.arange(2, 9)
# Smoothing term added to a text's window count, so that one unusual word does not flag a very short text.
_PRIOR_WINDOWS = 50
# Shares of toxic windows are calibrated on a logarithmic grid from 2**-16 to 1.
_STEPS_PER_DOUBLING, _STEPS = 4, 64


@dataclass(frozen=True)
class CompressionDictionaries:
    """The raw content of the two zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def margin_reader(self) -> Callable[[bytes], np.ndarray]:
        """Return a function that computes the margin of every window in a text."""
        compress_toxic = _make_compressor(self.toxic)
        compress_ordinary = _make_compressor(self.ordinary)

        @lru_cache(_WINDOW_CACHE_SIZE)
        def compute_margin(window: bytes) -> int:
            framed = _OPEN + window + _CLOSE + _FILLER
            return len(compress_ordinary(framed)) - len(compress_toxic(framed))

        return lambda data: np.fromiter(
            map(compute_margin, _split_into_windows(data)), np.int16
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A text is toxic if at least ``min_share`` of its windows have a margin of ``min_margin`` bytes or more."""

    dictionaries: CompressionDictionaries
    min_margin: int
    min_share: float


def _split_into_windows(data: bytes) -> list[bytes]:
    """Return the lowercased words of a text, splitting very long words into several windows."""
    words = (
        data.decode(errors="replace")
        .lower()
        .encode()
        .translate(_NORMALIZATION_TABLE)
        .split()
    )
    if max(map(len, words), default=0) <= _WINDOW_BYTES:
        return words
    return [
        word[start : start + _WINDOW_BYTES]
        for word in words
        for start in range(0, len(word), _WINDOW_BYTES)
    ]


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL,
        source_size=64,
        dict_size=1 << 16,
        min_match=_LEAST_MATCH,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content + _DICTIONARY_END, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, dictionary_windows: int = 20_000
) -> ToxicityModel:
    """Train dictionaries of at most ``dictionary_windows`` windows each, and calibrate the thresholds.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1), and every labelled document is used. Duplicates and
    near-duplicates with the same label are weighted to count as one text. Label rows containing a null are
    ignored, and conflicting labels resolve to toxic. Unless both classes are present, nothing is learned
    and the model predicts every text as non-toxic.
    """
    with scratch_scope(docs.sparkSession):
        labelled_df = _prepare_labelled_texts(docs, labels)
        dictionaries = _train_dictionaries(labelled_df, dictionary_windows)
        if not dictionaries.toxic:
            return ToxicityModel(dictionaries, int(_CANDIDATE_MARGINS[-1]), math.inf)
        return ToxicityModel(
            dictionaries, *_calibrate_thresholds(labelled_df, dictionaries)
        )


@stored_result
def _prepare_labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    valid_labels = labels.select(
        doc_id, (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    resolved_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select(doc_id, to_utf8_bytes("text").alias("data"))
    return weight_near_duplicates(
        balanced_join(texts, resolved_labels, ["doc_id"], "inner"), "toxic"
    )


def _count_windows(rows: Rows) -> Iterator[tuple]:
    for batch in batch_by_weight(rows, lambda row: len(row[1]) + 1, _COUNT_BATCH_BYTES):
        counts = defaultdict(Counter)
        for toxic, data, weight in batch:
            counts[toxic, weight].update(set(_split_into_windows(data)))
        for (toxic, weight), counter in counts.items():
            yield toxic, list(counter), weight * np.fromiter(counter.values(), np.int64)


def _sum_weights(weights: Column | str) -> Column:
    """Sum weights, rounding so that floating-point summation order cannot affect ties."""
    return F.round(F.sum(weights), _DECIMALS)


def _wilson_lower_bound(positives: Column, total: Column) -> Column:
    """Return the lower bound of the Wilson score interval with z = 2."""
    return (positives + 2 - 2 * sqrt(positives / total * (total - positives) + 1)) / (
        total + 4
    )


def _train_dictionaries(
    labelled_df: DataFrame, max_windows: int
) -> CompressionDictionaries:
    """Build both dictionaries, filling the toxic one with the windows most predictive of toxicity.

    Candidates are windows that at least double the odds of the toxic label. Each toxic text votes only for
    its strongest candidates, which keeps out harmless rare words that it happens to contain. Candidates
    that reach ``_CONFIDENCE_THRESHOLD`` need no votes, and rank after those that received some.
    """
    counts = map_partitions(
        labelled_df, _count_windows, "toxic boolean, window binary, texts double"
    )
    toxic_count = _sum_weights(col("toxic").cast("int") * col("texts")).alias(
        "in_toxic"
    )
    counts = materialize(
        counts.groupBy("window").agg(toxic_count, _sum_weights("texts").alias("texts"))
    )
    base_rate = (
        counts.agg(try_divide(F.sum("in_toxic"), F.sum("texts"))).first()[0] or 0.0
    )
    counts = counts.withColumn(
        "strength", _wilson_lower_bound(col("in_toxic"), col("texts"))
    )
    is_candidate = (col("in_toxic") > 1) & (
        col("strength") > 2 * base_rate / (1 + base_rate)
    )
    candidates = _collect_top_windows(
        counts.filter(is_candidate), col("strength"), _CANDIDATES_PER_SLOT * max_windows
    )
    ranks = {window: rank for rank, window in enumerate(candidates)}

    def emit_votes(rows: Rows) -> Iterator[tuple]:
        for _, data, weight in rows:
            yield weight, heapq.nsmallest(
                _VOTES_PER_TEXT, ranks.keys() & _split_into_windows(data), ranks.get
            )

    votes = map_partitions(
        labelled_df.filter("toxic"), emit_votes, "weight double, window binary"
    )
    vote_totals = votes.groupBy("window").agg(_sum_weights("weight").alias("votes"))
    ordinary_windows = _collect_top_windows(
        counts.filter(~is_candidate), col("texts") - col("in_toxic"), max_windows
    )
    confident_windows = _collect_top_windows(
        counts.filter(is_candidate & (col("strength") >= _CONFIDENCE_THRESHOLD)),
        col("strength"),
        max_windows,
    )
    toxic_windows = list(
        dict.fromkeys(
            _collect_top_windows(vote_totals, col("votes"), max_windows)
            + confident_windows
        )
    )
    return CompressionDictionaries(
        _build_dictionary_content(toxic_windows[:max_windows]),
        _build_dictionary_content(ordinary_windows),
    )


def _collect_top_windows(windows: DataFrame, score: Column, limit: int) -> list[bytes]:
    ranked_df = (
        windows.select((-score).alias("rank"), "window")
        .filter("rank < 0")
        .orderBy("rank", "window")
    )
    return [
        bytes(window)
        for _, window in sorted(materialize(ranked_df.limit(limit)).collect())
    ]


def _build_dictionary_content(ranked_windows: Iterable[bytes]) -> bytes:
    """Concatenate windows in reverse so the top-ranked come last, where match offsets are shortest."""
    return b"".join(
        _OPEN + window + _CLOSE for window in reversed(list(ranked_windows))
    )


def _calibrate_thresholds(
    labelled_df: DataFrame, dictionaries: CompressionDictionaries
) -> tuple[int, float]:
    """Return the margin and share thresholds that minimize the weighted classification error.

    Ties are broken by taking the smallest margin, then the median of its best shares.
    """

    def bin_shares(rows: Rows) -> Iterator[tuple]:
        compute_margins = dictionaries.margin_reader()
        for toxic, data, weight in rows:
            margins = compute_margins(data)
            shares = (margins >= _CANDIDATE_MARGINS[:, None]).sum(axis=1) / (
                len(margins) + _PRIOR_WINDOWS
            )
            bins = _STEPS + np.floor(
                _STEPS_PER_DOUBLING * np.log2(np.maximum(shares, 1e-30))
            )
            yield int(toxic), weight, np.arange(len(_CANDIDATE_MARGINS)), np.maximum(
                bins, 0
            ).astype(int)

    binned_df = map_partitions(
        labelled_df, bin_shares, "toxic int, weight double, margin int, step int"
    )
    cumulative_weights = np.zeros((2, len(_CANDIDATE_MARGINS), _STEPS))
    for toxic, margin_index, bin_index, bin_weight in (
        binned_df.groupBy("toxic", "margin", "step").sum("weight").collect()
    ):
        cumulative_weights[toxic, margin_index, bin_index:] += bin_weight
    errors = (
        cumulative_weights[1] + cumulative_weights[0, :, -1:] - cumulative_weights[0]
    ).round(_DECIMALS)
    margin_index = errors.min(axis=1).argmin()
    best_bins = np.flatnonzero(errors[margin_index] == errors.min())
    return int(_CANDIDATE_MARGINS[margin_index]), float(
        2 ** ((best_bins[len(best_bins) // 2] + 1 - _STEPS) / _STEPS_PER_DOUBLING)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, with 0.5 at the calibrated share) and ``predicted`` (1 if ``score >= 0.5``).

    Input columns with these names are replaced; others are kept. Each row is scored independently, using
    only its full text. A null or empty text scores 0. Empty input returns no rows.
    """
    score = apply_row_udf(partial(_make_scorer, model), "double", to_utf8_bytes("text"))
    return docs.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})


def _make_scorer(model: ToxicityModel) -> Callable[[bytes], float]:
    compute_margins = model.dictionaries.margin_reader()

    def score_text(data: bytes) -> float:
        margins = compute_margins(data)
        share = np.count_nonzero(margins >= model.min_margin) / (
            len(margins) + _PRIOR_WINDOWS
        )
        return share / (share + model.min_share)

    return score_text
