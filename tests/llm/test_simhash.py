"""Tests for SimHash grouping and the trie join against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from gaugeworks.llm.hamming import find_hamming_edges
from gaugeworks.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    find_connected_components,
    documents,
    generate_prose,
    with_edge_case_rows,
)
from tests.support.frames import assert_same_rows, make_dataframe, tuples


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, min(len(words), 1)))
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts]
    bit_counts = [sum(h >> bit & 1 for h in hashes) for bit in range(64)]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def group_brute_force(fingerprints: set[int], max_distance: int) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    return find_connected_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance],
    )


def generate_clustered_fingerprints() -> set[int]:
    """Generate chains with steps near the Hamming distance threshold, plus one dense cluster."""
    rng = random.Random(5)
    fingerprints = {0, 2**64 - 1, 2**63}
    for _ in range(60):
        bits = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.add(bits)
            bits ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 7)))
    for _ in range(200):
        fingerprints.add(bits ^ sum(1 << b for b in rng.sample(range(0, 64, 2), 5)))
    return set(map(signed, fingerprints))


@pytest.mark.parametrize(
    "budget, limit", [(0, 8192), (4, 8192), (6, 8192), (4, 20), (2, 4)]
)
def test_trie_join_components_match_brute_force(spark, budget, limit):
    fingerprints = generate_clustered_fingerprints()
    fingerprints_df = make_dataframe(
        spark, "fingerprint long", [(bits,) for bits in fingerprints]
    )
    edges = tuples(find_hamming_edges(fingerprints_df, budget, limit))
    assert find_connected_components(fingerprints, edges) == group_brute_force(
        fingerprints, budget
    )


def test_dense_cluster_is_split_and_yields_far_fewer_edges_than_pairs(spark):
    hypercube_df = spark.range(2**14).withColumnRenamed("id", "fingerprint")
    edges = tuples(find_hamming_edges(hypercube_df, 1, 8192))
    assert set(find_connected_components(range(2**14), edges).values()) == {0}
    edges = find_hamming_edges(hypercube_df.limit(2**10), 4).count()
    assert 2**10 - 1 <= edges <= 15 * 2**10


@pytest.fixture(scope="module")
def rows():
    texts = [generate_prose(seed, 900) for seed in range(10)]
    variants = [
        f"{text.upper()} {generate_prose(i, i)}"
        for text in texts
        for i in (0, 2, 9, 60)
    ]
    return with_edge_case_rows(
        [*texts, *variants, generate_prose(50, 90_000), generate_prose(51, 3)]
    )


def test_groups_match_brute_force(spark, rows):
    fingerprints = {
        text: reference_simhash(text) for text in {text for _, text in rows}
    }
    components = group_brute_force(set(fingerprints.values()), 4)
    assert 12 < len(set(components.values())) < len(components)

    def get_min_doc_id(text: str | None) -> int:
        return min(
            i
            for i, t in rows
            if i is not None
            and components[fingerprints[t]] == components[fingerprints[text]]
        )

    result_df = near_duplicate_groups(documents(spark, rows))
    assert_same_rows(
        result_df.select("doc_id", "fingerprint", "component_id"),
        [
            {
                "doc_id": i,
                "fingerprint": fingerprints[t],
                "component_id": get_min_doc_id(t),
            }
            for i, t in rows
        ],
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    a, b, c, d = (generate_prose(seed, 200) for seed in range(4))
    rows = [(5, a), (2, a.upper()), (3, b), (3, b), (3, c), (None, d), (None, d)]
    rows += [(7, None), (8, "")]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(2, a.upper()), (3, b), (3, c), (None, d), (7, None)]
    assert tuples(deduplicated_df, "doc_id", "text") == tuples(
        documents(spark, expected), "doc_id", "text"
    )
