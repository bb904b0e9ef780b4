"""Check the built-in queries' output columns against Python reference implementations on full sample tables."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate, cycle

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.compare import values
from tests.llm.test_mixing import reference_source_targets
from tests.llm.test_quality import METRIC_COLUMNS, reference_metrics
from tests.llm.test_simhash import (
    find_close_pairs,
    reference_components,
    reference_fingerprint,
)
from tests.llm.test_suffix_dedup import reference_suffix_dedup
from tests.llm.test_token_files import get_tokenizer_path
from walletlake.llm import queries


def read_texts(folder: str) -> list[tuple[int, str]]:
    rows = values(pq.read_table(f"{folder}/documents.parquet"), "doc_id", "text")
    return [(doc_id, text or "") for doc_id, text in rows]


def test_removed_bytes_and_digests(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    sizes = {doc_id: len(text.encode()) for doc_id, text in read_texts(folder)}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(removed_spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, removed_spans, kept_bytes in reference_suffix_dedup(
            read_texts(folder), 200
        )
    ]
    report = queries.suffix_array_dedup(spark, folder)
    assert values(
        report, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == sorted(expected)


def test_fingerprints_and_components(spark, sample_tables):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_texts(sample_tables)
    }
    components = reference_components(
        fingerprints.values(), find_close_pairs(fingerprints.values())
    )
    component_ids = {
        components[fp]: doc_id for doc_id, fp in reversed(fingerprints.items())
    }
    expected = [
        (doc_id, f"{fp % 2**64:016x}", component_ids[components[fp]])
        for doc_id, fp in fingerprints.items()
    ]
    report = queries.simhash_near_duplicates(spark, sample_tables)
    assert (
        len(component_ids) < len(fingerprints)
        and values(report, "doc_id", "fingerprint", "component_id") == expected
    )


def test_token_offsets_and_checksums(spark, sample_tables):
    doc_ids, texts = zip(*read_texts(sample_tables))
    encodings = Tokenizer.from_file(get_tokenizer_path()).encode_batch(
        texts, add_special_tokens=False
    )
    token_ids = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    report = queries.token_id_files(spark, sample_tables)
    assert values(report, "doc_id", "start", "n_tokens", "ids_crc32") == list(expected)


def test_basic_quality_metrics(spark, sample_tables):
    report = queries.quality_verdicts(spark, sample_tables).toArrow()
    assert values(report, *METRIC_COLUMNS) == [
        reference_metrics(*row) for row in read_texts(sample_tables)
    ]
    assert (True, True) not in values(report, "base_failed", "kept")


def test_source_mix_matches_targets_within_tolerance(spark, sample_tables):
    report = queries.source_mix(spark, sample_tables)
    rows = values(report, "source", "size", "source_size", "target", "taken")
    sizes, sampled_sizes = Counter(), Counter()
    for source, size, _, _, sampled_words in rows:
        assert 0 <= sampled_words <= 3 * size
        sizes[source] += size
        sampled_sizes[source] += sampled_words
    targets = reference_source_targets(sizes, dict(zip(sizes, cycle((5, 2, 1)))))
    assert sizes.total() == sum(
        len(text.encode().split()) for _, text in read_texts(sample_tables)
    )
    assert all(
        row[2:4] == (sizes[row[0]], pytest.approx(targets[row[0]])) for row in rows
    )
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.01)


def test_hosts_paths_and_site_rules(spark, sample_tables):
    def build_expected_row(page_id: int, url: str | None) -> tuple:
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = host.encode().lower().decode()
        matching_rules = [
            rule.name
            for rule in queries.SITE_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        return page_id, host, path, max(matching_rules, key=len, default=None)

    pages = values(pq.read_table(f"{sample_tables}/pages.parquet"), "page_id", "url")
    report = queries.url_verdicts(spark, sample_tables).toArrow()
    assert values(report, "page_id", "host", "path", "rule") == [
        build_expected_row(*page) for page in pages
    ]
    rule_verdicts = {pair for pair in values(report, "rule", "verdict") if pair[0]}
    assert rule_verdicts and rule_verdicts <= {
        (rule.name, rule.verdict) for rule in queries.SITE_RULES
    }
