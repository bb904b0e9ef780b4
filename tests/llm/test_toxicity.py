"""Check that compression-distance scoring detects sparse abusive words in held-out text."""

from __future__ import annotations

import random

import pytest

from tests.compare import values_by_key, values
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    words,
)
from walletlake.llm.toxicity import fit_toxicity, score_toxicity
from walletlake.runtime import create_small_dataframe

# Synthetic insults used as test data.
INSULTS = ("blorf", "gwaddlepox", "zuffwhip", "dweebax")
LABEL_SCHEMA = "doc_id bigint, toxic int"


def abusive(seed: int, count: int) -> str:
    rng = random.Random(seed)
    tokens = words(seed, count)
    for i in rng.sample(range(count), 1 + count // 50):
        tokens[i] = rng.choice(INSULTS)
    return " ".join(tokens)


def make_labelled_rows(seeds: range) -> list[tuple[int, str]]:
    return [
        (seed, (prose if seed % 8 else abusive)(seed, 40 + seed % 200))
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    duplicates = [
        (1000 + n, f"{abusive(8, 100)} {' '.join(INSULTS)} harmless") for n in range(10)
    ]
    labels = [(seed, int(seed % 8 == 0)) for seed in range(400)] + [
        (doc_id, 1) for doc_id, _ in duplicates
    ]
    edge_case_labels = [(None, 1), (1, None), (8, 0), (9999, 1)]
    docs = documents(
        spark,
        [*make_labelled_rows(range(400)), *duplicates, (2, None), (None, "blorf")],
    )
    return fit_toxicity(
        docs, create_small_dataframe(spark, labels + edge_case_labels, LABEL_SCHEMA)
    )


def test_classifies_held_out_texts_correctly(spark, model):
    scored_df = score_toxicity(
        documents(spark, make_labelled_rows(range(500, 700))), model
    )
    assert values_by_key(scored_df, "doc_id", "predicted") == {
        seed: int(seed % 8 == 0) for seed in range(500, 700)
    }


def test_benign_words_from_duplicated_toxic_text_score_zero(spark, model):
    assert values(
        score_toxicity(documents(spark, [(1, "harmless " * 50)]), model), "score"
    ) == [0.0]


@pytest.mark.parametrize("changed_words", [0, 2])
def test_learns_rare_insults_when_duplicates_skew_training_data(spark, changed_words):
    def make_rows(seeds: range) -> list[tuple[int, str]]:
        return [
            (n, f"{prose(n, 60)} {'' if n % 10 else INSULTS[n // 10 % 4]}")
            for n in seeds
        ]

    def make_duplicate(doc_id: int) -> tuple[int, str]:
        tokens = [f"harmless{n}" for n in range(80)]
        for i in random.Random(doc_id).sample(range(80), changed_words):
            tokens[i] = f"edit{doc_id}"
        return doc_id, " ".join([*tokens, INSULTS[0]])

    training_rows = [*make_rows(range(200)), *map(make_duplicate, range(1000, 1100))]
    labels = [(n, int(n >= 1000 or n % 10 == 0)) for n, _ in training_rows]
    fitted_model = fit_toxicity(
        documents(spark, training_rows),
        create_small_dataframe(spark, labels, LABEL_SCHEMA),
    )
    scored_df = score_toxicity(
        documents(spark, make_rows(range(500, 600))), fitted_model
    )
    assert values_by_key(scored_df, "doc_id", "predicted") == {
        n: int(n % 10 == 0) for n in range(500, 600)
    }


def test_learns_insult_that_always_cooccurs_with_stronger_predictors(spark):
    suffixes = ["blorf zuffwhip dweebax"] * 12 + ["blorf zuffwhip"] * 8 + [""] * 180
    training_rows = [
        (n, f"{prose(n, 60)} {suffix}") for n, suffix in enumerate(suffixes)
    ]
    labels = [(n, int(bool(suffix))) for n, suffix in enumerate(suffixes)]
    fitted_model = fit_toxicity(
        documents(spark, training_rows),
        create_small_dataframe(spark, labels, LABEL_SCHEMA),
    )
    held_out_df = documents(
        spark, [(1, prose(500, 60) + " dweebax" * 3), (2, prose(500, 60))]
    )
    assert values_by_key(
        score_toxicity(held_out_df, fitted_model), "doc_id", "predicted"
    ) == {1: 1, 2: 0}


def test_detects_abuse_at_end_of_long_text(spark, model):
    text = f"{prose(1, 20_000)} {'BLORF, Zuffwhip! ' * 200}"
    assert values(
        score_toxicity(documents(spark, [(1, text)]), model), "predicted"
    ) == [1]


def test_handles_edge_case_rows(odd_docs, model):
    result = score_toxicity(odd_docs, model)
    actual = values(result, "score", "predicted")
    assert len(actual) == len(make_edge_case_rows()) and all(
        0 <= score < 0.5 and not predicted for score, predicted in actual
    )
    assert_columns_preserved(result, "Score")


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_scores_are_zero_unless_trained_on_both_classes(
    spark, odd_docs, no_docs, labels
):
    degenerate_model = fit_toxicity(
        odd_docs, create_small_dataframe(spark, labels, LABEL_SCHEMA)
    )
    assert set(values(score_toxicity(odd_docs, degenerate_model), "score")) == {0.0}
    assert score_toxicity(no_docs, degenerate_model).isEmpty()
