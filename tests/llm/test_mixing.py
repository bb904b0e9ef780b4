"""Test that source mixing gets as close to its targets as possible without splitting documents."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import values
from tests.llm.corpora import assert_columns_preserved, documents, make_edge_case_rows
from walletlake.llm.mixing import apply_mix, fit_budget, plan_mix
from walletlake.llm.queries import assign_source_weights
from walletlake.runtime import create_small_dataframe


def reference_source_targets(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        scale = (sum(sizes.values()) - sum(3 * sizes[name] for name in capped)) / sum(
            weights[name] for name in sizes.keys() - capped
        )
        if not (
            over_cap := {
                name
                for name in sizes.keys() - capped
                if scale * weights[name] > 3 * sizes[name]
            }
        ):
            return {
                name: 3 * sizes[name] if name in capped else scale * weights[name]
                for name in sizes
            }
        capped |= over_cap


def totals(plan_df) -> tuple[Counter, dict, Counter]:
    sizes = Counter()
    targets = {}
    sampled_sizes = Counter()
    for source, size, target, copies in values(
        plan_df, "source", "size", "target", "copies"
    ):
        assert 0 <= copies <= 3
        sizes[source] += size
        sampled_sizes[source] += size * copies
        targets[source] = target
    return sizes, targets, sampled_sizes


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 6), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_knapsack_finds_total_closest_to_budget(histogram, budget_fraction):
    lengths, counts = np.array(sorted(histogram.items())).T
    budget = int(budget_fraction * (lengths @ counts))
    selected = fit_budget(lengths, counts, budget)
    min_error = min(
        abs(lengths @ choice - budget)
        for choice in product(*(range(count + 1) for count in counts))
    )
    assert (
        abs(lengths @ selected - budget) == min_error
        and (0 <= selected).all()
        and (selected <= counts).all()
    )


def test_large_source_meets_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(5, 20_000)
    counts = 10**9 // lengths
    budget = int(lengths @ counts) // 3
    selected = fit_budget(lengths, counts, budget)
    assert lengths @ selected == budget and selected / counts == pytest.approx(
        1 / 3, rel=1e-2
    )


def test_finds_closest_total_with_few_very_long_documents():
    lengths = np.array([7, 10**6, 3 * 10**6])
    counts = np.array([2, 1, 1])
    for seed in range(8):
        assert lengths @ fit_budget(lengths, counts, 2_900_000, seed) == 3 * 10**6


@pytest.mark.usefixtures("as_if_large")
def test_targets_are_capped_redistributed_and_met(spark):
    rng = random.Random(5)
    counts = {"hot": 400, "mid": 60, "small": 22, "tiny": 2, None: 80}
    weights = {"hot": 1, "mid": 5, "small": 2, "tiny": 5, None: 2}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "w " * (9 if n % 3 else rng.randrange(60)), None, name)
        for n, name in enumerate(sources)
    ]
    weights_df = create_small_dataframe(
        spark, weights.items(), "source string, weight int"
    )
    docs = documents(spark, [*rows, (-1, "left out", None, "unweighted")])
    plan_df = plan_mix(docs, weights_df, fitted_words=200)
    sizes, targets, sampled_sizes = totals(plan_df)
    assert (
        sizes.pop("unweighted"),
        targets.pop("unweighted"),
        sampled_sizes.pop("unweighted"),
    ) == (2, 0, 0)
    assert targets == pytest.approx(reference_source_targets(sizes, weights))
    assert sampled_sizes == {
        source: round(target) for source, target in targets.items()
    }
    repartitioned_plan_df = plan_mix(docs.repartition(5), weights_df, fitted_words=200)
    copies = Counter(dict(values(plan_df, "doc_id", "copies")))
    assert Counter(values(apply_mix(repartitioned_plan_df), "doc_id")) == +copies


@pytest.mark.usefixtures("as_if_large")
def test_quota_selects_subset_of_duplicate_rows(spark):
    weights_df = create_small_dataframe(
        spark, [("books", 5), ("news", 2), ("web", 1)], "source string, weight int"
    )
    rows = [(n, "w " * 100, None, "books") for n in range(1000)]
    rows += [(1000, "w " * 100, None, "web"), (None, "w " * 100, None, "news")] * 1000
    plan_df = plan_mix(documents(spark, rows), weights_df)
    assert Counter(values(apply_mix(plan_df), "source")) == {
        "books": 1875,
        "news": 750,
        "web": 375,
    }
    assert Counter(values(plan_df.filter("source = 'web'"), "copies")) == {
        1: 375,
        0: 625,
    }
    assert_columns_preserved(plan_df, "size")


def test_handles_edge_cases(odd_docs):
    weights_df = assign_source_weights(odd_docs)
    weights = dict(values(weights_df, "source", "weight"))
    assert weights == {"books": 5, "web": 2, "Ärchive": 1, None: 5}
    plan_df = plan_mix(odd_docs, weights_df)
    sizes, targets, sampled_sizes = totals(plan_df)
    lengths = [
        (row[3], len((row[1] or "").encode().split())) for row in make_edge_case_rows()
    ]
    assert Counter(values(plan_df, "source", "size")) == Counter(lengths)
    assert targets == pytest.approx(reference_source_targets(sizes, weights))
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= 1 + max(size for name, size in lengths if name == source) / 2
        )
    assert_columns_preserved(plan_df, "size")


def test_handles_empty_inputs(no_docs):
    assert plan_mix(no_docs, assign_source_weights(no_docs)).isEmpty()
