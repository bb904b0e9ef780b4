"""Tests for URL filtering with site rules and mined association rules. All URLs are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql.functions import lit

from tests.compare import values_by_key, values
from walletlake.llm.queries import SITE_RULES
from walletlake.llm.urls import (
    ALLOW,
    BLOCK,
    SiteRule,
    TokenRule,
    filter_urls,
    mine_url_rules,
)
from walletlake.runtime import create_small_dataframe

EXAMPLE_SCHEMA = "url string, blocked boolean"
CASES = {
    "http://a.Example.NET/en/1?x=/de/": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
    "http://example.net": ("example.net", "", None, ALLOW),
    "http://example.net?/en/": ("example.net", "", None, ALLOW),
    "http://net/": ("net", "/", "net/", BLOCK),
    "http://internet/": ("internet", "/", None, ALLOW),
    "https://m.example.com/de/#top": (
        "m.example.com",
        "/de/",
        "example.com/de/",
        BLOCK,
    ),
    "https://example.com/de": ("example.com", "/de", None, ALLOW),
    "x://É.org/fr/\n://b.net/": ("É.org", "/fr/\n://b.net/", "org/fr/", ALLOW),
    "http://a.test/"
    + "long/" * 20_000: ("a.test", "/" + "long/" * 20_000, None, ALLOW),
    "example.net/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def pages(spark, urls):
    conflicting_columns = [
        lit(0).alias(name) for name in ("Host", "path", "rule", "verdict", "tokens")
    ]
    return create_small_dataframe(spark, [(url,) for url in urls], "url string").select(
        "*", *conflicting_columns
    )


def test_longest_matching_site_rule_takes_precedence(spark):
    verdicts_df = filter_urls(pages(spark, [*CASES, None]), SITE_RULES)
    actual = values(verdicts_df, "url", "host", "path", "rule", "verdict")
    assert (
        len(actual) == len(CASES) + 1 and {row[0]: row[1:] for row in actual} == CASES
    )


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [SiteRule(ALLOW, "a.test"), SiteRule(BLOCK, "a.test")]
    assert values(filter_urls(pages(spark, ["http://a.test/"]), rules), "verdict") == [
        BLOCK
    ]


@pytest.mark.usefixtures("as_if_large")
def test_mines_multi_token_rule_when_single_tokens_are_not_predictive(spark):
    examples = [
        (
            f"http://{host}.test/{word}/{n}",
            host == "spam" or (host, word) == ("free", "prize"),
        )
        for host, word, n in product(
            ["free", "shop", "news", "spam"], ["prize", "help", "about"], range(6)
        )
    ]
    rules = mine_url_rules(
        create_small_dataframe(
            spark, [*examples, (None, True), ("http://x.test/", None)], EXAMPLE_SCHEMA
        )
    )
    assert rules == [
        TokenRule(("host:spam",), 18, 1.0),
        TokenRule(("host:free", "path:prize"), 6, 1.0),
    ]
    held_out_cases = {
        "https://www.FREE.example/a/prize.html": BLOCK,
        "http://spam.example/": BLOCK,
        "http://free.test/help": ALLOW,
        "http://prize.test/free": ALLOW,
        "http://spam.org/fr/": ALLOW,
    }
    assert (
        values_by_key(
            filter_urls(pages(spark, held_out_cases), SITE_RULES, rules),
            "url",
            "verdict",
        )
        == held_out_cases
    )


def test_frequent_long_url_does_not_cause_combinatorial_explosion(spark):
    long_url = "http://a.test/" + "/".join(f"w{n}" for n in range(60))
    rules = mine_url_rules(
        create_small_dataframe(
            spark, [(long_url, True), ("http://a.test/", False)] * 30, EXAMPLE_SCHEMA
        )
    )
    verdicts_df = filter_urls(
        pages(spark, [long_url, "http://a.test/"]), token_rules=rules
    )
    assert values_by_key(verdicts_df, "url", "verdict") == {
        long_url: BLOCK,
        "http://a.test/": ALLOW,
    }


def reference_url_rules(examples: list[tuple[list[str], bool]]) -> set[TokenRule]:
    total_counts = Counter()
    blocked_counts = Counter()
    for words, is_blocked in examples:
        tokens = sorted({"host:test", *(f"path:{word}" for word in words)})
        itemsets = [
            itemset
            for size in range(1, len(tokens) + 1)
            for itemset in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets if is_blocked else ())
    confident_itemsets = [
        itemset
        for itemset, count in blocked_counts.items()
        if count >= 5 and count / total_counts[itemset] >= 0.8
    ]
    return {
        TokenRule(
            itemset,
            blocked_counts[itemset],
            blocked_counts[itemset] / total_counts[itemset],
        )
        for itemset in confident_itemsets
        if not any(set(other) < set(itemset) for other in confident_itemsets)
    }


@pytest.mark.parametrize("basket_tokens", [3, 10, 20])
def test_rules_mined_from_long_urls_match_brute_force(spark, basket_tokens):
    rng, examples = Random(3), []
    for _ in range(90):
        words = rng.sample([f"w{n}" for n in range(24)], rng.randint(2, 15))
        words += [f"twin{word}" for word in words if word in ("w1", "w2")]
        examples.append((words, rng.random() < 0.55))
    rows = [
        ("http://test/" + "/".join(words), is_blocked) for words, is_blocked in examples
    ]
    rules = mine_url_rules(
        create_small_dataframe(spark, rows, EXAMPLE_SCHEMA), basket_tokens=basket_tokens
    )
    expected = reference_url_rules(examples)
    assert len(rules) == len(expected) > 0 and set(rules) == expected


def test_mines_five_token_rule(spark):
    full_url = "http://a.test/v/w/x/y/z"
    partial_urls = [
        "http://a.test/" + "/".join(segments) for segments in combinations("vwxyz", 4)
    ]
    rows = [(url, url == full_url) for url in (full_url, *partial_urls)] * 5
    rules = mine_url_rules(create_small_dataframe(spark, rows, EXAMPLE_SCHEMA))
    assert rules == [TokenRule(tuple(f"path:{word}" for word in "vwxyz"), 5, 1.0)]
    verdicts_df = filter_urls(
        pages(spark, [full_url, *partial_urls]), token_rules=rules
    )
    assert values_by_key(verdicts_df, "url", "verdict") == {
        full_url: BLOCK,
        **dict.fromkeys(partial_urls, ALLOW),
    }


def test_counts_candidate_rules_in_multiple_passes(spark):
    rows = [
        (f"http://h{host}.test/p{page}", host == page)
        for host, page in product(range(4), repeat=2)
    ] * 5
    rules = mine_url_rules(
        create_small_dataframe(spark, rows, EXAMPLE_SCHEMA), proposals_at_once=8
    )
    assert rules == [TokenRule((f"host:h{n}", f"path:p{n}"), 5, 1.0) for n in range(4)]


def test_long_url_with_conflicting_labels_yields_no_rules(spark):
    long_url = "http://a.test/" + "/".join(f"w{n}" for n in range(3000))
    assert (
        mine_url_rules(
            create_small_dataframe(
                spark, [(long_url, True), (long_url, False)] * 30, EXAMPLE_SCHEMA
            )
        )
        == []
    )


def test_handles_empty_input(spark):
    assert mine_url_rules(create_small_dataframe(spark, [], EXAMPLE_SCHEMA)) == []
    assert (
        mine_url_rules(
            create_small_dataframe(spark, [("no scheme", True)] * 9, EXAMPLE_SCHEMA)
        )
        == []
    )
    assert filter_urls(pages(spark, []), SITE_RULES).isEmpty()
