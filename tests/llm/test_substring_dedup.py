"""Check de Bruijn deduplication against a brute-force lookup of the first document containing each n-gram."""

from __future__ import annotations

import math
import random

import pytest

from tests.compare import values
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    mask_to_spans,
    normalize_rows,
)
from walletlake.llm.substring_dedup import (
    find_path_endpoints,
    remove_duplicate_word_spans,
    find_repeated_edges,
)
from walletlake.runtime import create_small_dataframe


def reference_substring_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    tokenized_docs = [
        (math.inf if row[0] is None else row[0], tuple((row[1] or "").encode().split()))
        for row in rows
    ]
    first_doc_by_ngram = {}
    for doc_order, words in sorted(tokenized_docs):
        for i in range(len(words) - window_size + 1):
            first_doc_by_ngram.setdefault(words[i : i + window_size], doc_order)
    results = []
    for row, (doc_order, words) in zip(rows, tokenized_docs):
        removal_mask = [False] * len(words)
        for i in range(len(words) - window_size + 1):
            if first_doc_by_ngram[words[i : i + window_size]] < doc_order:
                removal_mask[i : i + window_size] = [True] * window_size
        kept_bytes = b" ".join(
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        )
        results.append(
            (row[0], len(words), mask_to_spans(removal_mask), kept_bytes.decode())
        )
    return normalize_rows(results)


def found(result) -> list[tuple]:
    return normalize_rows(
        result.select("doc_id", "n_words", "removed_spans", "kept_text").collect()
    )


def test_handles_edge_case_rows(odd_docs):
    result = remove_duplicate_word_spans(odd_docs)
    assert found(result) == reference_substring_dedup(make_edge_case_rows(), 13)
    assert_columns_preserved(result, "n_words")


@pytest.mark.usefixtures("as_if_large")
def test_handles_graph_with_branches_and_cycles(spark):
    rng = random.Random(7)
    rows = [
        (rng.randrange(90), " ".join(rng.choices("abc", k=rng.randrange(40))))
        for _ in range(120)
    ]
    assert found(
        remove_duplicate_word_spans(documents(spark, rows), 6)
    ) == reference_substring_dedup(rows, 6)


def test_paths_end_where_documents_converge_or_diverge(spark):
    walks = {1: [1, 2, 3, 4, 5, 6, 7], 2: [1, 2, 3, 4, 5, 6, 8], 3: [9, 4, 5, 6]}
    rows = [
        (doc_id, doc_id, *step)
        for doc_id, walk in walks.items()
        for step in zip(walk, [*walk[1:], 0])
    ]
    occurrences_df = create_small_dataframe(
        spark, rows, "first_id bigint, last_id bigint, edge bigint, successor bigint"
    )
    endpoints_df = find_path_endpoints(find_repeated_edges(occurrences_df))
    assert values(endpoints_df, "edge", "opens") == [
        (1, True),
        (3, False),
        (4, True),
        (6, False),
    ]


def test_handles_empty_input(no_docs):
    assert found(remove_duplicate_word_spans(no_docs)) == []
