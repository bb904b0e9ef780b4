"""Test the prefix-filtered join against a brute-force sliding-window search."""

from __future__ import annotations

import re

import pytest

from tests.compare import values
from tests.llm.corpora import (
    PASSAGE,
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    mask_to_spans,
    normalize_rows,
    words,
)
from walletlake.llm.decontamination import find_contamination
from walletlake.runtime import create_small_dataframe

BENCHMARK_ITEMS = [
    (9, PASSAGE.replace(" ", ", ").title()),
    (10, prose(1000, 14)),
    (10, prose(1000, 14)),
    (11, "one"),
    (12, "again " * 20),
    (13, " ".join(words(1, 400)[195:202])),
    (14, " ".join(reversed(words(14, 13)))),
    (15, "two\u00a0joined été"),
    (16, None),
    (17, "?!"),
    (18, " ".join(words(12, 2, "east"))),
    (None, prose(17, 20)),
]
COLUMNS = ("doc_id", "n_words", "n_hit", "hit_spans", "item_ids", "contaminated")


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def reference_contamination(rows: list[tuple]) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in BENCHMARK_ITEMS:
        item_words = tokenize_words(text)
        for start in range(max(len(item_words) - 12, bool(item_words))):
            item_ids_by_ngram.setdefault(item_words[start : start + 13], set()).add(
                item_id
            )
    results = []
    for doc_id, text, *_ in rows:
        doc_words = tokenize_words(text)
        matched_ids = set()
        hits = [False] * len(doc_words)
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(doc_words) - size + 1):
                if doc_words[start : start + size] in item_ids_by_ngram:
                    hits[start : start + size] = [True] * size
                    matched_ids |= item_ids_by_ngram[
                        doc_words[start : start + size]
                    ] - {None}
        is_contaminated = any(hits) and 20 * sum(hits) >= len(doc_words)
        results.append(
            (
                doc_id,
                len(doc_words),
                sum(hits),
                mask_to_spans(hits),
                sorted(map(str, matched_ids)),
                is_contaminated,
            )
        )
    return normalize_rows(results)


@pytest.mark.usefixtures("as_if_large")
def test_edge_cases_match_reference(spark, odd_docs):
    result_df = find_contamination(odd_docs, benchmark(spark, BENCHMARK_ITEMS))
    assert normalize_rows(
        result_df.select(*COLUMNS).collect()
    ) == reference_contamination(make_edge_case_rows())
    assert_columns_preserved(result_df, "n_words")


def test_contamination_threshold_is_five_percent_of_words(spark):
    ngram = prose(1000, 13)
    rows = [
        (1, f"{ngram} {'filler ' * 247}"),
        (2, f"{'filler ' * 248} {ngram}"),
        (3, prose(1000, 12)),
    ]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, [(1, PASSAGE)])
    )
    assert values(result_df, "doc_id", "n_hit", "contaminated") == [
        (1, 13, True),
        (2, 13, False),
        (3, 0, False),
    ]


def test_handles_empty_inputs(spark, odd_docs, no_docs):
    assert find_contamination(no_docs, benchmark(spark, BENCHMARK_ITEMS)).isEmpty()
    assert values(find_contamination(odd_docs, benchmark(spark, [])), "n_hit") == [
        0
    ] * len(make_edge_case_rows())
