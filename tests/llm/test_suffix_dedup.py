"""Check suffix-array deduplication against a brute-force count of every byte window."""

from __future__ import annotations

from collections import Counter
from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    mask_to_spans,
    normalize_rows,
)
from walletlake.llm import minimizers, spans
from walletlake.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from walletlake.llm.suffix_dedup import remove_repeated_bytes

BYTE_FRAGMENTS = st.sampled_from(
    [b"a", b"b", b"\x00", b"\xff", b"ab" * 40, b"\x00" * 70, b"aab" * 30]
)


def reference_suffix_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    results = []
    for row, text in zip(rows, texts):
        removal_mask = [False] * len(text)
        for i in range(len(text) - window_size + 1):
            if window_counts[text[i : i + window_size]] > 1:
                removal_mask[i : i + window_size] = [True] * window_size
        results.append(
            (
                row[0],
                mask_to_spans(removal_mask),
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return normalize_rows(results)


def found(result) -> list[tuple]:
    return normalize_rows(
        result.select("doc_id", "removed_spans", "kept_bytes").collect()
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, database=None)
@given(
    st.lists(BYTE_FRAGMENTS, max_size=12).map(b"".join),
    st.integers(1, 3),
    st.integers(1, 200),
)
def test_concatenated_buckets_equal_suffix_array(text, step, bucket_size):
    positions = range(0, len(text), step)
    buckets = SuffixSorter(text).buckets(np.array(positions, int), bucket_size)
    assert np.concatenate(list(buckets)).tolist() == sorted(
        positions, key=lambda i: text[i:]
    )


def test_identical_windows_share_a_bucket_across_chunks(monkeypatch):
    monkeypatch.setattr(minimizers, "_WINDOWS_AT_ONCE", 97)
    text = (prose(1, 40) * 3 + "z" * 150).encode()
    minimizer_runs = minimizers.MinimizerScheme(
        30, 10, partial(np.frombuffer, dtype=np.uint8)
    ).stretches(text)
    starts, ends = spans.unpack(minimizer_runs.spans)
    windows = [text[i : i + 30] for i in range(len(text) - 29)]
    buckets = np.repeat(minimizer_runs.buckets, ends - starts)
    assert len(set(zip(windows, buckets, strict=True))) == len(set(windows))


def test_handles_edge_case_rows(odd_docs):
    result = remove_repeated_bytes(odd_docs)
    assert found(result) == reference_suffix_dedup(make_edge_case_rows(), 200)
    assert_columns_preserved(result)


@pytest.mark.usefixtures("as_if_large")
def test_finds_all_duplicates_when_buckets_exceed_block_size(odd_docs):
    assert found(
        remove_repeated_bytes(odd_docs, 24, block_bytes=400)
    ) == reference_suffix_dedup(make_edge_case_rows(), 24)


def test_match_requires_full_window_within_one_document(spark):
    exact_length = prose(1, 99)[:200]
    too_short = prose(2, 99)[:199]
    split_text = prose(3, 99)[:300]
    texts = [
        f"<{exact_length}>",
        f"[{exact_length}]",
        f"<{too_short}>",
        f"[{too_short}]",
        split_text[:150],
        split_text[150:],
        split_text,
    ]
    rows = list(enumerate([*texts, "y" * 200, "z" * 201]))
    result = found(remove_repeated_bytes(documents(spark, rows)))
    assert result == reference_suffix_dedup(rows, 200)
    assert [doc_id for doc_id, removed_spans, _ in result if removed_spans] == [0, 1, 8]


def test_handles_empty_input(no_docs):
    assert found(remove_repeated_bytes(no_docs)) == []
