"""Tests for hard negative mining against brute-force pairwise scoring with Python integers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeworks.llm import strassen
from gaugeworks.llm.hard_negatives import HardNegativeMiner
from tests.support.frames import make_dataframe, tuples


def mine_brute_force(rows: list[tuple], miner: HardNegativeMiner) -> list[tuple]:
    valid = {}
    for id, embedding, label in rows:
        if None not in (id, label, *(embedding if embedding is not None else [None])):
            if all(abs(256 * x) < 2**63 for x in embedding):
                row = (label, [math.floor(256 * x) for x in embedding])
                valid[id] = min(row, valid.get(id, row))
    expected, (low, high) = [], miner.window_pct
    for anchor, (label, vector) in valid.items():
        scores = {
            id: sum(x * y for x, y in zip(vector, row[1])) for id, row in valid.items()
        }
        candidates = [id for id in valid if id != anchor and abs(scores[id]) < 2**63]
        ranked = sorted(
            candidates if anchor % 5 == 0 else (), key=lambda id: (-scores[id], id)
        )
        for positive in [id for id in ranked if valid[id][0] == label][
            : miner.n_positives
        ]:
            score = scores[positive]
            in_window = [
                id for id in ranked if low * score <= 100 * scores[id] <= high * score
            ]
            negatives = [id for id in in_window if valid[id][0] != label][
                : miner.n_negatives
            ]
            for rank, id in enumerate(negatives, start=1):
                expected.append((anchor, positive, rank, id, score, scores[id]))
    return sorted(expected)


def embeddings() -> list[tuple]:
    """Generate synthetic embeddings, a third of them identical, plus edge-case rows."""
    rng = random.Random(5)
    shared = [0.25] * 67

    def make_vector() -> list[float]:
        return [
            rng.choice([-0.3, 0.0, 0.001, 0.5]) for _ in range(rng.choice([67, 67, 40]))
        ]

    rows = [
        (id, make_vector() if id % 3 else shared, rng.randrange(3))
        for id in range(-20, 150)
    ]
    invalid = [None, [None, 1.0], [math.nan], [-math.inf], [1e30]]
    rows += [(1000 + 5 * i, embedding, 0) for i, embedding in enumerate(invalid)]
    rows += [(None, shared, 0), (2000, shared, None), (2005, [], 1), (2010, shared, 99)]
    rows += [
        (2**62 + id, [3e6 * (1 + id % 5), 1e15 * (id > 8)], id % 2)
        for id in range(1, 12)
    ]
    return [*rows, rows[0], (rows[5][0], shared, 0)]


def run_miner(spark, rows: list[tuple], miner: HardNegativeMiner) -> list[tuple]:
    df = make_dataframe(spark, "vec_id long, embedding array<double>, label int", rows)
    conflicting_cols = dict.fromkeys(
        "id vector row score rank positives is_anchor down".split(), F.lit(0)
    )
    return tuples(miner.mine(df.withColumns(conflicting_cols), lambda id: id % 5 == 0))


@pytest.mark.parametrize(
    "miner",
    [
        HardNegativeMiner(),
        HardNegativeMiner(block_values=67 * 30, tile=(7, 11)),
        HardNegativeMiner(n_positives=70, n_negatives=2, window_pct=(-50, 300)),
    ],
)
def test_triplets_match_brute_force(spark, miner):
    expected = mine_brute_force(embeddings(), miner)
    assert len(expected) > 300 and run_miner(spark, embeddings(), miner) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 1)], [(1, [1.0], 1), (2, [1.0], 1)]])
def test_returns_no_triplets_for_too_few_rows(spark, rows):
    assert run_miner(spark, rows, HardNegativeMiner()) == []


@settings(deadline=None, max_examples=40)
@given(
    st.tuples(*[st.integers(1, 21)] * 3), st.sampled_from([2, 5]), st.integers(1, 63)
)
def test_strassen_matches_matmul_even_with_integer_overflow(dims, leaf_size, bits):
    rng = np.random.default_rng(bits)
    left, right = (
        rng.integers(-(2**bits), 2**bits - 1, dims[i : i + 2]) for i in (0, 1)
    )
    assert np.array_equal(strassen.multiply(left, right, leaf_size), left @ right)


def test_typical_tile_uses_seven_half_size_multiplications(monkeypatch):
    shapes, original_einsum = [], np.einsum

    def einsum_spy(subscripts: str, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shapes.append((*left.shape, right.shape[1]))
        return original_einsum(subscripts, left, right)

    monkeypatch.setattr(np, "einsum", einsum_spy)
    strassen.inner_products(np.ones((127, 64), np.int64), np.ones((2048, 64), np.int64))
    assert shapes == [(64, 32, 1024)] * 7
