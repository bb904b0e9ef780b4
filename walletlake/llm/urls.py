"""Allow or block URLs using explicit site rules and association rules mined from labelled URLs."""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, combinations, product

import numpy as np
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from walletlake.llm.tasks import Rows, map_partitions, apply_row_udf
from walletlake.runtime import (
    materialize,
    materialize_with_count,
    scratch_scope,
    create_small_dataframe,
)

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# FP-growth generates candidate itemsets of up to this many tokens. Longer candidates extend the undecided
# itemsets: those that are frequent but still below the confidence threshold.
_MAX_SEED_TOKENS = 3
_UNDECIDED_ITEMSET_SCHEMA = "tokens array<string>, allowed bigint"


@dataclass(frozen=True)
class SiteRule:
    """A verdict for a host and all its subdomains, on the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TokenRule:
    """Block URLs that contain all ``tokens``. ``support`` is the number of matching blocked examples."""

    tokens: tuple[str, ...]
    support: int
    confidence: float


class _InvertedIndex:
    """Finds the itemsets that a URL contains, checking only those indexed under one of its tokens."""

    def __init__(self, itemsets: Sequence[tuple[str, ...]]) -> None:
        token_counts = Counter(token for tokens in itemsets for token in tokens)
        self._postings = defaultdict(list)
        for itemset_id, tokens in enumerate(itemsets):
            self._postings[min(tokens, key=token_counts.get)].append(
                (itemset_id, frozenset(tokens))
            )

    def matches(self, basket: str) -> list[int]:
        tokens = set(basket.split())
        postings = (
            posting for token in tokens for posting in self._postings.get(token, ())
        )
        return [itemset_id for itemset_id, itemset in postings if itemset <= tokens]


def _parse_url(url: Column) -> dict[str, Column]:
    text = coalesce(url.cast("string"), lit(""))
    host, path, query = (
        regexp_extract(text, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
        "query": query,
    }


def tokenize_url(url: Column) -> Column:
    """Return the distinct tokens of a URL, each prefixed with its URL part, such as ``host:example``."""

    def tokenize_part(name: str, part: Column) -> Column:
        words = regexp_extract_all(lower(part), lit(_TOKEN_PATTERN), 0)
        return transform(words, lambda word: concat(lit(f"{name}:"), word))

    return array_distinct(
        concat(*[tokenize_part(name, part) for name, part in _parse_url(url).items()])
    )


def mine_url_rules(
    labelled_df: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.8,
    min_examples: int = 5,
    *,
    basket_tokens: int = 10,
    proposals_at_once: int = 200_000,
) -> list[TokenRule]:
    """Mine rules, best first, from rows with a ``url`` and a boolean ``blocked``; nulls are ignored.

    The rules are all itemsets, of any size, that occur in at least ``min_support`` of the blocked URLs and
    at least ``min_examples`` of them, and that reach ``min_confidence`` while no proper subset does.
    FP-growth generates the short candidates from baskets of up to ``basket_tokens`` tokens, then undecided
    itemsets are extended one token at a time until none remain. Each pass over the URLs evaluates about
    ``proposals_at_once`` candidates. These two parameters only affect performance: URLs are never truncated.

    Duplicate rows are counted individually. Without blocked examples there are no rules.
    """
    if basket_tokens < _MAX_SEED_TOKENS:
        raise ValueError(f"basket_tokens must be at least {_MAX_SEED_TOKENS}.")
    examples = labelled_df.select("url", "blocked").dropna()
    with scratch_scope(labelled_df.sparkSession):
        baskets = materialize(
            examples.select(tokenize_url(col("url")).alias("tokens"), "blocked")
        )
        min_count = math.ceil(
            max(min_examples, min_support * baskets.filter("blocked").count(), 1)
        )
        single_token_rules, equivalent_tokens = _find_frequent_tokens(
            baskets, min_count
        )
        confident_rules = [
            rule for rule in single_token_rules if rule.confidence >= min_confidence
        ]
        undecided_rules = [
            rule for rule in single_token_rules if rule.confidence < min_confidence
        ]
        confident_rules += _mine_multi_token_rules(
            baskets,
            undecided_rules,
            min_count,
            min_confidence,
            basket_tokens,
            proposals_at_once,
        )
    minimal_rules = [
        TokenRule(tuple(sorted(variant)), rule.support, rule.confidence)
        for rule in confident_rules
        for variant in product(*map(equivalent_tokens.get, rule.tokens))
    ]
    return sorted(
        minimal_rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def _support_and_confidence() -> list[Column]:
    return [
        count_if("blocked").alias("support"),
        avg(col("blocked").cast("int")).alias("confidence"),
    ]


def _find_frequent_tokens(
    baskets: DataFrame, min_count: int
) -> tuple[list[TokenRule], dict[str, list[str]]]:
    """Return single-token rules with support of at least ``min_count``, and each token's equivalents.

    Tokens that occur in exactly the same URLs are equivalent and share one representative. The result size
    is bounded by the mean tokens per URL divided by the minimum support fraction, regardless of row count.
    """
    url_hash = xxhash64("tokens").cast("decimal(38,0)").alias("url")
    occurrences = baskets.select(url_hash, "*").select(
        "url", "blocked", explode("tokens").alias("token")
    )
    token_stats = occurrences.groupBy("token").agg(
        *_support_and_confidence(), F.sum("url").alias("urls")
    )
    grouped = token_stats.filter(col("support") >= min_count).groupBy(
        "support", "confidence", "urls"
    )
    token_groups = grouped.agg(
        array_sort(collect_list("token")).alias("twins")
    ).collect()
    single_token_rules = [
        TokenRule((group.twins[0],), group.support, group.confidence)
        for group in token_groups
    ]
    return single_token_rules, {group.twins[0]: group.twins for group in token_groups}


def _mine_multi_token_rules(
    baskets: DataFrame,
    single_token_rules: list[TokenRule],
    min_count: int,
    min_confidence: float,
    basket_tokens: int,
    batch_size: int,
) -> Iterator[TokenRule]:
    """Yield the minimal combinations of ``single_token_rules`` that reach ``min_confidence``, level by level.

    Two kinds of frequent itemsets cannot be part of such a rule and are pruned. The first has a token that
    excludes no allowed URL, so any rule would have the same confidence without it. The second occurs only
    in baskets that are themselves below ``min_confidence``, so no superset can reach it.
    """
    spark = baskets.sparkSession
    candidate_tokens = {rule.tokens[0] for rule in single_token_rules}
    covering_baskets, basket_count = materialize_with_count(
        _build_covering_baskets(
            baskets.filter("blocked"), candidate_tokens, basket_tokens
        )
    )
    if basket_count < min_count:
        return
    seeds = _mine_seed_itemsets(covering_baskets, basket_count, min_count)
    basket_stats = _count_baskets(baskets, candidate_tokens)
    rows = [
        (rule.tokens, round(rule.support / rule.confidence) - rule.support)
        for rule in single_token_rules
    ]
    frontier = [create_small_dataframe(spark, rows, _UNDECIDED_ITEMSET_SCHEMA)]
    size = 1
    while frontier:
        undecided_df = reduce(DataFrame.union, frontier)
        frontier = []
        size = size + 1
        candidates = (
            seeds.filter(F.size("tokens") == size)
            if size <= _MAX_SEED_TOKENS
            else _generate_candidates(undecided_df)
        )
        for min_subset_allowed in _batch_pruned_candidates(
            candidates, undecided_df, batch_size
        ):
            rows = []
            for tokens, support, url_count, max_confidence in _evaluate_candidates(
                basket_stats, list(min_subset_allowed), min_count
            ):
                if support / url_count >= min_confidence:
                    yield TokenRule(tokens, support, support / url_count)
                elif (
                    url_count - support < min_subset_allowed[tokens]
                    and max_confidence >= min_confidence
                ):
                    rows.append((tokens, url_count - support))
            if rows:
                frontier.append(
                    materialize(
                        create_small_dataframe(spark, rows, _UNDECIDED_ITEMSET_SCHEMA)
                    )
                )


def _build_covering_baskets(
    baskets: DataFrame, candidate_tokens: set[str], max_tokens: int
) -> DataFrame:
    """Return baskets of up to ``max_tokens`` such that any ``_MAX_SEED_TOKENS`` candidate tokens of a URL share one.

    FP-growth enumerates frequent itemsets of every size, so its cost can double with each token in a basket.
    A longer URL is therefore split into blocks and emitted as all combinations of ``_MAX_SEED_TOKENS``
    blocks. This can overestimate an itemset's support, but never underestimates it.
    """
    block_size = max_tokens // _MAX_SEED_TOKENS

    def split_baskets(rows: Rows) -> Iterator[tuple]:
        for (basket,) in rows:
            tokens = sorted(candidate_tokens.intersection(basket.split()))
            if len(tokens) > max_tokens:
                blocks = [
                    tokens[start : start + block_size]
                    for start in range(0, len(tokens), block_size)
                ]
                yield from (
                    ([list(chain(*combination))],)
                    for combination in combinations(blocks, _MAX_SEED_TOKENS)
                )
            elif len(tokens) > 1:
                yield ([tokens],)

    return map_partitions(
        baskets.select(array_join("tokens", " ")), split_baskets, "tokens array<string>"
    )


def _mine_seed_itemsets(
    baskets: DataFrame, basket_count: int, min_count: int
) -> DataFrame:
    """Return the itemsets of two to ``_MAX_SEED_TOKENS`` tokens that occur in at least ``min_count`` baskets."""
    # Spark rounds minSupport * row count up, so subtract half a row to get exactly min_count.
    frequent_itemsets = (
        FPGrowth(itemsCol="tokens", minSupport=(min_count - 0.5) / basket_count)
        .fit(baskets)
        .freqItemsets
    )
    seeds = frequent_itemsets.filter(F.size("items").between(2, _MAX_SEED_TOKENS))
    return materialize(seeds.select(array_sort("items").alias("tokens")))


def _count_baskets(baskets: DataFrame, candidate_tokens: set[str]) -> DataFrame:
    """Count total ``urls`` and ``blocked`` URLs for each distinct ``basket`` of candidate tokens."""

    def filter_tokens(basket: str) -> str:
        return " ".join(sorted(candidate_tokens.intersection(basket.split())))

    basket = apply_row_udf(
        lambda: filter_tokens, "string", array_join("tokens", " ")
    ).alias("basket")
    grouped = baskets.select(basket, "blocked").groupBy("basket")
    return materialize(
        grouped.agg(count_if("blocked").alias("blocked"), F.count("*").alias("urls"))
    )


def _generate_candidates(undecided_df: DataFrame) -> DataFrame:
    """Merge each pair of sorted itemsets that differ only in their last token (the Apriori join step)."""
    split_df = undecided_df.select(
        F.slice("tokens", 1, F.size("tokens") - 1), element_at("tokens", -1)
    )
    pairs = (
        split_df.toDF("stem", "one")
        .join(split_df.toDF("stem", "other"), "stem")
        .filter("one < other")
    )
    return pairs.select(concat("stem", array("one", "other")).alias("tokens"))


def _batch_pruned_candidates(
    candidates: DataFrame, undecided_df: DataFrame, batch_size: int
) -> Iterator[dict[tuple, int]]:
    """Yield the candidates whose immediate subsets are all undecided, in batches of about ``batch_size``.

    Each batch maps a candidate to the minimum allowed URL count among those subsets.
    """
    subsets = transform("tokens", lambda token: array_remove("tokens", token))
    exploded_df = candidates.select("tokens", explode(subsets).alias("part"))
    matches = exploded_df.join(undecided_df.toDF("part", "allowed"), "part").groupBy(
        "tokens"
    )
    matches = matches.agg(
        F.min("allowed").alias("allowed"), F.count("*").alias("parts")
    )
    pruned_df, count = materialize_with_count(
        matches.filter(col("parts") == F.size("tokens")).drop("parts")
    )
    num_batches = math.ceil(count / batch_size)
    for batch_index in range(num_batches):
        batch_df = pruned_df.filter(
            pmod(xxhash64("tokens"), num_batches) == batch_index
        )
        yield {
            tuple(tokens): allowed_count for tokens, allowed_count in batch_df.collect()
        }


def _evaluate_candidates(
    basket_stats: DataFrame, candidates: list[tuple[str, ...]], min_count: int
) -> list[tuple]:
    """Return each frequent candidate with its support, total URL count and maximum basket confidence."""

    def match_candidates(rows: Rows) -> Iterator[tuple]:
        index = _InvertedIndex(candidates)
        return (
            (blocked_count, url_count, np.array(index.matches(basket), int))
            for basket, blocked_count, url_count in rows
        )

    grouped = map_partitions(
        basket_stats, match_candidates, "blocked bigint, urls bigint, rule int"
    ).groupBy("rule")
    max_confidence = F.max(col("blocked") / col("urls"))
    metrics = grouped.agg(
        F.sum("blocked").alias("support"), F.sum("urls"), max_confidence
    )
    return [
        (candidates[itemset_id], *rest)
        for itemset_id, *rest in metrics.filter(col("support") >= min_count).collect()
    ]


def filter_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    token_rules: Sequence[TokenRule] = (),
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, ``rule``, ``mined_rule`` and ``verdict``, without a shuffle.

    The longest matching site rule sets the verdict and is named in ``rule``; blocking rules win ties.
    If none matches, the URL is blocked if it matches a token rule. ``mined_rule`` holds the tokens of the
    first matching token rule. Input columns with these names are replaced; others are kept.

    A URL that is null or has no ``://`` has an empty host and path, and is allowed. Each row is evaluated
    independently, using its full URL. Empty input returns no rows.
    """
    parts = _parse_url(col("url"))
    pages = pages.withColumns({"host": parts["host"], "path": parts["path"]})
    host, path = col("host"), col("path")
    site_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            site_rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    site_rule = coalesce(
        *site_matches, lit(None).cast("struct<name string, verdict string>")
    )
    itemsets = [rule.tokens for rule in token_rules]

    def make_matcher() -> Callable[[str], str | None]:
        index = _InvertedIndex(itemsets)
        return lambda basket: (
            " ".join(itemsets[min(matches)])
            if (matches := index.matches(basket))
            else None
        )

    mined_rule = apply_row_udf(
        make_matcher, "string", array_join(tokenize_url(col("url")), " ")
    )
    mined_verdict = when(mined_rule.isNull(), ALLOW).otherwise(BLOCK)
    return pages.withColumns(
        {
            "rule": site_rule["name"],
            "mined_rule": mined_rule,
            "verdict": coalesce(site_rule["verdict"], mined_verdict),
        }
    )
