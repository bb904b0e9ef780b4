"""Test that language filters identify the language of held-out text."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.compare import values_by_key, values
from tests.llm.corpora import (
    SYLLABLES,
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
)
from walletlake.llm import language
from walletlake.llm.language import fit_language_filters, identify_language

TRAINING_ROWS = [
    (seed, prose(seed, 200, lang), lang) for lang in SYLLABLES for seed in range(5)
]
HOLDOUT_ROWS = [
    (seed, prose(seed, 3, lang).upper(), lang)
    for lang in SYLLABLES
    for seed in range(50, 70)
]


@pytest.fixture(scope="module")
def filters(spark):
    invalid_rows = [(1, None, "north"), (2, "123", "digits"), (3, prose(3, 50), None)]
    return fit_language_filters(documents(spark, [*TRAINING_ROWS, *invalid_rows]))


def test_identifies_short_held_out_texts(spark, filters):
    assert sorted(filters.languages) == sorted(SYLLABLES)
    predictions = values(
        identify_language(documents(spark, HOLDOUT_ROWS), filters),
        "lang",
        "lang_pred",
        "score",
    )
    assert all(
        lang == predicted and 0.8 < score <= 1 for lang, predicted, score in predictions
    )


def test_corrects_for_false_positives_in_saturated_filter(spark):
    rng = random.Random(1)
    rows = [
        (0, "".join(rng.choices("abcdefgh ", k=1500)), "crowded"),
        (1, prose(1, 50, "east"), "east"),
    ]
    saturated_filters = fit_language_filters(documents(spark, rows), slot_bits=12)
    assert saturated_filters.false_positive_rates.max() > 0.4
    greek_text = "".join(rng.choices("αβγδεζηθικλμ ", k=3000))
    docs = documents(
        spark, [(0, greek_text), (1, f"{greek_text} {prose(2, 150, 'east')}")]
    )
    result_df = identify_language(docs, saturated_filters)
    assert values_by_key(result_df, "doc_id", "score")[0] < 0.1
    assert values_by_key(result_df, "doc_id", "lang_pred")[1] == "east"


def test_supports_more_than_eight_languages(spark):
    docs = documents(
        spark, [(0, f"{letter * 3} {letter * 5}", letter) for letter in "abcdefghijk"]
    )
    predictions = values(
        identify_language(docs, fit_language_filters(docs)), "lang", "lang_pred"
    )
    assert all(lang == predicted for lang, predicted in predictions)


def test_long_text_is_not_truncated(spark, filters):
    text = f"{prose(1, 100)} " * 800 + f"{prose(2, 100, 'east')} " * 1600
    assert values(
        identify_language(documents(spark, [(1, text)]), filters), "lang_pred"
    ) == ["east"]


def test_handles_edge_cases(odd_docs, filters):
    result_df = identify_language(odd_docs, filters)
    predictions = values(result_df, "text", "lang_pred", "score")
    assert len(predictions) == len(make_edge_case_rows())
    for text, predicted, score in predictions:
        assert (predicted == "und") != any(
            map(str.isalpha, text or "")
        ) and 0 <= score <= 1
    assert_columns_preserved(result_df, "Score")


def test_handles_empty_inputs(odd_docs, no_docs, filters):
    assert identify_language(no_docs, filters).isEmpty()
    result_df = identify_language(odd_docs, fit_language_filters(no_docs))
    assert set(values(result_df, "lang_pred", "score")) == {("und", 0.0)}


@pytest.mark.parametrize("most_held", [1, 150, 1 << 19])
def test_ngram_counts_are_independent_of_buffer_size(monkeypatch, most_held):
    rows = [
        (f"l{n % 3}", ("abc " * (n % 5) + "defgé hij"[n % 10 :]).encode())
        for n in range(200)
    ]
    hasher = language._NgramHasher()
    expected = Counter(
        (lang, ngram)
        for lang, data in rows
        for chunk in hasher.of(data)
        for ngram in chunk
    )
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 16)
    monkeypatch.setattr(language, "_MOST_HELD_NGRAMS", most_held)
    actual = Counter()
    for lang, hashes, counts in language._count_ngrams(iter(rows)):
        actual.update({(lang, ngram): count for ngram, count in zip(hashes, counts)})
    assert actual == expected
