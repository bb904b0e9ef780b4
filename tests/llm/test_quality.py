"""Test that base quality metrics are exact and the line classifier separates content from boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tests.compare import values_by_key, values
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    normalize_rows,
    words,
)
from walletlake.llm.chain_crf import ChainCrf
from walletlake.llm.quality import fit_line_model, evaluate_quality
from walletlake.runtime import create_small_dataframe

LABEL_SCHEMA = "doc_id bigint, quality int"
METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def article(seed: int, lines: int) -> str:
    return "\n".join(
        f"{prose(100 * seed + line, 25).capitalize()}." for line in range(lines)
    )


def menu(seed: int, lines: int) -> str:
    """Generate synthetic navigation menu boilerplate."""
    return "\n".join(
        " | ".join(words(100 * seed + line, 12)).upper() for line in range(lines)
    )


def reference_metrics(doc_id: int | None, text: str) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    doc_words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [
        tuple(doc_words[start : start + 8]) for start in range(len(doc_words) - 7)
    ]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(8)
        }
    )
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    base_failed = len(doc_words) < 20 or 100 * n_repeat_words > 30 * len(doc_words)
    return (
        doc_id,
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, (article if seed % 4 else menu)(seed, 1 + seed % 20))
        for seed in range(60)
    ]
    labels = [(seed, int(seed % 4 > 0)) for seed in range(60)] + [
        (None, 0),
        (1, None),
        (4, 1),
    ]
    docs = documents(spark, [*rows, (1, None), (None, "text")])
    return fit_line_model(
        docs, create_small_dataframe(spark, labels, LABEL_SCHEMA), sample_size=50
    )


@pytest.mark.parametrize("length", [1, 2, 7])
def test_viterbi_and_forward_backward_match_brute_force(length):
    rng = np.random.default_rng(length)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(9, 3))
    paths = np.array(list(product((0, 1), repeat=length)))
    transition_counts = np.array(
        [
            np.bincount([2 * a + b for a, b in pairwise(path)], minlength=4)
            for path in paths
        ]
    )
    path_weights = np.exp(
        paths @ (features[:length] @ crf.weights)
        + transition_counts @ crf.transitions.ravel()
    )
    assert crf.decode(features[:length]) == paths[path_weights.argmax()].tolist()
    marginals, transition_expectations = crf.expectations(
        features[:, None], np.arange(9)[:, None] < length
    )
    assert marginals[:length, 0] == pytest.approx(
        path_weights @ paths / path_weights.sum()
    )
    assert transition_expectations.ravel() == pytest.approx(
        path_weights @ transition_counts / path_weights.sum()
    )


def test_filters_documents_by_content_line_ratio(spark, model):
    rows = [
        (1, article(70, 4)),
        (2, menu(71, 4)),
        (3, f"{menu(72, 2)}\n{article(73, 6)}\n\n{menu(74, 2)}"),
        (4, f"{menu(75, 9)}\n{article(76, 3)}"),
        (5, "Short but fine."),
    ]
    result_df = evaluate_quality(documents(spark, rows), model)
    assert values_by_key(result_df, "doc_id", "kept") == {
        1: True,
        2: False,
        3: True,
        4: False,
        5: False,
    }
    assert values_by_key(result_df, "doc_id", "content_text")[3] == article(73, 6)


def test_edge_cases_match_reference(spark, model):
    rows = [
        *make_edge_case_rows(),
        (50, "a <b> & c\r\na <b> & c\n \n \na <b> & c\n\x1c"),
        (51, prose(1, 19)),
    ]
    result_df = evaluate_quality(documents(spark, rows), model)
    expected = normalize_rows(reference_metrics(row[0], row[1] or "") for row in rows)
    assert normalize_rows(result_df.select(*METRIC_COLUMNS).collect()) == expected
    assert (True, True) not in values(result_df, "base_failed", "kept")
    assert_columns_preserved(result_df, "n_words")


def test_falls_back_to_base_rules_without_labels(spark, odd_docs, no_docs):
    untrained_model = fit_line_model(
        no_docs, create_small_dataframe(spark, [], LABEL_SCHEMA)
    )
    flags = values(evaluate_quality(odd_docs, untrained_model), "base_failed", "kept")
    assert set(flags) == {(True, False), (False, True)}
    assert evaluate_quality(no_docs, untrained_model).isEmpty()
