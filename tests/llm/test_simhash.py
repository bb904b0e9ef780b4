"""Check that tiled SimHash comparison finds the same connected components as all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import values
from tests.llm.corpora import (
    assert_columns_preserved,
    make_edge_case_rows,
    normalize_rows,
)
from walletlake.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    choose_pool_masks,
    assign_simhash_groups,
)
from walletlake.runtime import create_small_dataframe


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_close_pairs(fingerprints) -> list[tuple[int, int]]:
    return [
        pair
        for pair in combinations(set(fingerprints), 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= 3
    ]


def reference_components(fingerprints, edges) -> dict[int, frozenset[int]]:
    components = {fp: frozenset([fp]) for fp in fingerprints}
    for source, target in edges:
        components |= dict.fromkeys(
            components[source] | components[target],
            components[source] | components[target],
        )
    return components


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    rows = [(row[0], reference_fingerprint(row[1])) for row in make_edge_case_rows()]
    fingerprints = [fp for _, fp in rows]
    components = reference_components(fingerprints, find_close_pairs(fingerprints))

    def get_component_id(fingerprint: int) -> int | None:
        return min(
            {doc_id for doc_id, fp in rows if fp in components[fingerprint]} - {None},
            default=None,
        )

    return [(doc_id, fp, get_component_id(fp), components[fp]) for doc_id, fp in rows]


def test_handles_edge_case_rows(odd_docs, expected):
    result = assign_simhash_groups(odd_docs)
    actual = result.select("doc_id", "fingerprint", "component_id").collect()
    assert normalize_rows(actual) == normalize_rows(row[:3] for row in expected)
    assert_columns_preserved(result)


def test_keeps_one_row_per_component(odd_docs, expected):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    representatives = {
        component: (component_id,) for _, _, component_id, component in expected
    }
    assert normalize_rows(deduped_df.select("doc_id").collect()) == normalize_rows(
        representatives.values()
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("tile_size", "count"), [(8, 1), (1000, 10**7), (8, 10**12)])
def test_preserves_components_across_tiles_and_pools(spark, tile_size, count):
    rng = random.Random(3)
    fingerprints = [
        0,
        7,
        -1,
        -8,
        *(to_signed_int64(rng.getrandbits(64)) for _ in range(40)),
    ]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(to_signed_int64(rng.choice(fingerprints) ^ flip_mask))
    distinct_df = create_small_dataframe(
        spark, [(fp,) for fp in set(fingerprints)], "fingerprint bigint"
    )
    edges = find_near_duplicate_edges(
        distinct_df, 3, tile_size, choose_pool_masks(count, 3, 10**6)
    )
    assert reference_components(
        fingerprints, values(edges, "source", "target")
    ) == reference_components(fingerprints, find_close_pairs(fingerprints))


def test_pool_mask_count_grows_with_corpus_size():
    assert [
        len(choose_pool_masks(10**exponent, 3, 10**6)) for exponent in (6, 10, 13, 15)
    ] == [1, 4, 10, 20]


@pytest.mark.parametrize("power", range(6, 13))
def test_expected_pool_size_is_near_target(power):
    for mask in choose_pool_masks(10**power, 3, 1 << 15):
        assert 1 << 12 < 10**power >> (mask % 2**64).bit_count() <= 1 << 15


@settings(deadline=None, database=None)
@given(st.integers(0, 60), st.sets(st.integers(0, 63), max_size=8))
def test_fingerprints_within_hamming_radius_share_a_pool(exponent, flipped_bits):
    difference = sum(1 << bit for bit in flipped_bits)
    assert any(
        not mask & difference
        for mask in choose_pool_masks(2**exponent, len(flipped_bits), 1000)
    )


def test_handles_empty_input(no_docs):
    assert assign_simhash_groups(no_docs).isEmpty()
