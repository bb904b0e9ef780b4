"""Mix sources according to target weights, fitting each source's word budget as a subset-sum problem.

Documents of equal length are interchangeable for budgeting, so the solver works on a length histogram. A
source with n words has fewer than sqrt(2n) + 1 distinct lengths, regardless of its document count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from walletlake.llm.documents import DOC_KEY, pack_documents, restore_columns
from walletlake.llm.tasks import Rows, map_partitions, stored_result
from walletlake.operators.joins import balanced_join
from walletlake.operators.ordered import with_running_totals
from walletlake.runtime import materialize

_ITEM_KEY = [*DOC_KEY, "source"]
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A fit whose relative error exceeds the tolerance is retried with a larger knapsack table, up to this limit.
_TOLERANCE, _MOST_FITTED_WORDS = 1e-4, 1 << 22


def _null_safe_source_key(column_name: str) -> Column:
    """Wrap the source name in a struct to make it a null-safe join key."""
    return struct(col(column_name).cast("string").alias("name")).alias("source")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fitted_words: int = 1 << 15,
) -> DataFrame:
    """Compute how many ``copies`` of each document are needed for its ``source`` to reach its word target.

    ``weights`` must have ``source`` and ``weight`` columns. The budget is ``budget_share`` times the total
    word count, allocated to sources by weight. Each source is capped at ``max_copies`` times its own word
    count, and the excess is redistributed to the others. Copy counts within a source differ by at most
    one. The last ``fitted_words`` words of each target are matched as closely as whole documents allow.

    Adds ``size`` (in words), ``source_size``, ``target`` and ``copies``. Existing columns with these names
    are overwritten; all others are preserved.

    Null is treated as a regular source, and sources without a positive weight get no copies. Multiple
    weights for a source are summed. Null or empty texts have size 0 and are included only in full epochs
    of their source. Texts are never split or truncated. Rows with the same id, text and source count as
    separate documents. Ties are broken by a hash of ``seed``, id and text, then by a hash of the row, so
    results are deterministic. Empty input returns no rows.
    """
    rows = pack_documents(docs).select(
        *DOC_KEY, _null_safe_source_key("row.source"), "row"
    )
    plan = _compute_copy_counts(
        rows, weights, budget_share, max_copies, seed, fitted_words
    )
    output_columns = {
        name: col(name) for name in ("size", "source_size", "target", "copies")
    }
    planned_docs = rows.join(plan.filter("extra = 0"), _ITEM_KEY)
    items_with_extras = plan.filter("extra > 0")
    if not items_with_extras.isEmpty():
        planned_docs = planned_docs.unionByName(
            _distribute_extra_copies(rows, items_with_extras)
        )
    return restore_columns(planned_docs, **output_columns)


def apply_mix(planned_docs: DataFrame) -> DataFrame:
    """Replicate each row of the ``plan_mix`` output ``copies`` times, dropping rows with zero copies."""
    exploded_copies = explode(array_repeat(col("copies"), col("copies").cast("int")))
    return planned_docs.withColumn("copies", exploded_copies)


@stored_result
def _compute_copy_counts(
    rows: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_copies: int,
    seed: int,
    fitted_words: int,
) -> DataFrame:
    """Return one row per ``_ITEM_KEY`` with its base ``copies`` and how many rows get one more (``extra``)."""
    word_count = coalesce(
        regexp_count(col("row.text").cast("string"), lit(_WORD_PATTERN)), lit(0)
    )
    items = materialize(
        rows.groupBy(*_ITEM_KEY, word_count.cast("bigint").alias("length")).count()
    )
    length_counts = materialize(
        items.groupBy("source", "length").agg(F.sum("count").alias("count"))
    )
    source_targets = _compute_source_targets(
        length_counts, weights, budget_share, max_copies
    )
    histogram = array_sort(collect_list(struct("length", "count")))
    histograms = (
        length_counts.groupBy("source")
        .agg(histogram.alias("lengths"))
        .join(source_targets, "source")
    )
    quotas = map_partitions(
        histograms.select(
            "source.name", "source_size", "target", "lengths.length", "lengths.count"
        ),
        partial(_compute_quotas, seed, fitted_words),
        "source string, source_size bigint, target double, epochs bigint, length bigint, quota bigint",
    ).withColumn("source", _null_safe_source_key("source"))
    hashed_items = items.withColumn("draw", xxhash64(lit(seed), *DOC_KEY))
    ranked_items = with_running_totals(
        hashed_items, ["source", "length"], ["draw", *DOC_KEY], ["count"]
    )
    excess = col("running_count") - col("quota")
    copies = col("epochs") + (excess <= 0).cast("bigint")
    extra = (
        when(excess.between(1, col("count")), col("count") - excess)
        .otherwise(0)
        .alias("extra")
    )
    return balanced_join(
        ranked_items, quotas, ["source", "length"], "inner", counts=length_counts
    ).select(
        *_ITEM_KEY,
        col("length").alias("size"),
        "source_size",
        "target",
        copies.alias("copies"),
        extra,
    )


@stored_result
def _distribute_extra_copies(rows: DataFrame, divided: DataFrame) -> DataFrame:
    """Rank duplicate rows that straddle a quota boundary and add one copy to the first ``extra`` rows."""
    sort_columns = {
        "tie": xxhash64(col("row").cast("string")),
        "serial": monotonically_increasing_id(),
    }
    duplicates = balanced_join(rows, divided, _ITEM_KEY, "inner")
    materialized_rows = materialize(
        duplicates.withColumns({**sort_columns, "place": lit(1)})
    )
    ranked_rows = with_running_totals(
        materialized_rows, _ITEM_KEY, list(sort_columns), ["place"]
    )
    copies = col("copies") + (col("running_place") <= col("extra")).cast("bigint")
    return ranked_rows.withColumn("copies", copies).select(duplicates.columns)


def _compute_source_targets(
    length_counts: DataFrame, weights: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Return each source's ``source_size`` and ``target``, allocating the budget by water-filling.

    Sources reach their cap in ascending order of words per unit weight. For each source, assuming that
    all earlier sources are capped gives an allocation per unit weight for the rest. This is a lower bound
    on the true allocation, and is exact for the first uncapped source.
    """
    source_weights = (
        weights.filter(col("weight") > 0)
        .groupBy(_null_safe_source_key("source"))
        .agg(F.sum("weight").alias("weight"))
    )
    source_sizes = length_counts.groupBy("source").agg(
        F.sum(col("length") * col("count")).alias("source_size")
    )
    size = col("source_size")
    weight = col("weight")
    sources = source_sizes.join(source_weights, "source", "left").withColumn(
        "weight", coalesce(weight, lit(0.0))
    )
    sources = materialize(sources)
    weighted_sources = sources.filter(weight > 0).withColumns(
        {"mix": lit(0), "per_weight": size / weight}
    )
    totals = with_running_totals(
        weighted_sources, ["mix"], ["per_weight", "source"], ["source_size", "weight"]
    )
    remaining_budget = budget_share * col("total_source_size") - max_copies * (
        col("running_source_size") - size
    )
    words_per_weight = totals.agg(
        F.max(remaining_budget / (col("total_weight") - col("running_weight") + weight))
    ).first()[0]
    return sources.withColumn(
        "target", least(max_copies * size, weight * (words_per_weight or 0.0))
    ).drop("weight")


def _compute_quotas(seed: int, fitted_words: int, rows: Rows) -> Iterator[tuple]:
    for source, size, target, lengths, counts in rows:
        epochs, budget = divmod(round(target), size) if size else (0, 0)
        yield source, size, target, epochs, lengths, fit_budget(
            lengths, counts, budget, seed, fitted_words
        )


def fit_budget(
    lengths: np.ndarray,
    counts: np.ndarray,
    budget: int,
    seed: int = 0,
    fitted_words: int = 1 << 15,
) -> np.ndarray:
    """Return the number of documents to select per length so that their total approximates ``budget``.

    ``lengths`` must be sorted in ascending order. All but ``fitted_words`` of the budget is filled by
    proportional stratified sampling, which preserves the source's length distribution. A bounded
    knapsack then fills the remainder. If long documents push the error above the tolerance, the fit is
    retried with more of the budget assigned to the knapsack.
    """
    attempts = [_fit_budget_counts(lengths, counts, budget, seed, fitted_words)]

    def compute_error(selected: np.ndarray) -> int:
        return abs(int(lengths @ selected) - budget)

    while compute_error(attempts[-1]) > _TOLERANCE * budget and fitted_words < min(
        budget, _MOST_FITTED_WORDS
    ):
        fitted_words = min(16 * fitted_words + 1, _MOST_FITTED_WORDS)
        attempts.append(_fit_budget_counts(lengths, counts, budget, seed, fitted_words))
    return min(attempts, key=compute_error)


def _fit_budget_counts(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int, fitted_words: int
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    selected = np.zeros(len(lengths), np.int64)
    remaining = budget
    if budget > fitted_words:
        sample_fraction = (budget - fitted_words) / int(lengths @ counts)
        deficit = 0.0
        for index in np.flatnonzero(lengths)[::-1].tolist():
            length = int(lengths[index])
            count = int(counts[index])
            deficit += sample_fraction * length * count
            selected[index] = max(
                min(int(deficit / length + rng.random()), count, remaining // length), 0
            )
            deficit -= length * int(selected[index])
            remaining -= length * int(selected[index])
    # Very long documents can leave a remainder too large for the knapsack table. Fill the excess greedily.
    for index in np.flatnonzero(lengths)[::-1].tolist():
        length = int(lengths[index])
        excess = max(remaining - 2 * fitted_words, 0)
        n_additional = min(
            int(counts[index] - selected[index]),
            remaining // length,
            -(-excess // length),
        )
        selected[index] += n_additional
        remaining -= n_additional * length
    return selected + solve_subset_sum(lengths, counts - selected, remaining, rng)


def solve_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to ``counts`` of each length to get closest to ``budget``, preferring the lower total on ties.

    Counts are split into bundles of 1, 2, 4 and so on (binary splitting). The dynamic programming table
    records the bundle that first reached each total. Bundles are processed in a seeded random order to
    avoid bias towards any length.
    """
    bundles = []
    for index in np.flatnonzero((lengths > 0) & (lengths < 2 * budget)).tolist():
        remaining = min(int(counts[index]), (2 * budget - 1) // int(lengths[index]))
        bundle = 1
        while remaining:
            bundles.append((index, min(bundle, remaining)))
            remaining = remaining - bundles[-1][1]
            bundle = 2 * bundle
    bundle_words = [int(lengths[index]) * n_docs for index, n_docs in bundles]
    reachable = np.zeros(min(2 * budget, sum(bundle_words)) + 1, bool)
    backpointers = np.zeros(len(reachable), np.int32)
    reachable[0] = True
    for bundle in rng.permutation(len(bundles)).tolist():
        new_totals = (
            np.flatnonzero(
                reachable[: -bundle_words[bundle]] & ~reachable[bundle_words[bundle] :]
            )
            + bundle_words[bundle]
        )
        reachable[new_totals], backpointers[new_totals] = True, bundle
        if budget < len(reachable) and reachable[budget]:
            break
    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected = np.zeros(len(lengths), np.int64)
    while total:
        index, n_docs = bundles[backpointers[total]]
        selected[index] += n_docs
        total -= bundle_words[backpointers[total]]
    return selected
