"""Exact integer matrix multiplication using Strassen's algorithm (1969)."""

from __future__ import annotations

import numpy as np

# Sentinel for a product that overflows int64.
OVERFLOW = np.iinfo(np.int64).min


def multiply(left: np.ndarray, right: np.ndarray, leaf_size: int = 32) -> np.ndarray:
    """Multiply two int64 matrices using seven half-size products instead of eight.

    Odd dimensions are zero-padded, and recursion stops once any dimension is at most ``leaf_size``.
    Intermediate sums may wrap around, but every result entry that fits in int64 is exact.
    """
    if min(*left.shape, *right.shape) <= leaf_size:
        return np.einsum("ik,kj->ij", left, right)
    (a, b, c, d), (e, f, g, h) = _split_quadrants(left), _split_quadrants(right)
    m1 = multiply(a + d, e + h, leaf_size)
    m2 = multiply(c + d, e, leaf_size)
    m3 = multiply(a, f - h, leaf_size)
    m4 = multiply(d, g - e, leaf_size)
    m5 = multiply(a + b, h, leaf_size)
    m6 = multiply(c - a, e + f, leaf_size)
    m7 = multiply(b - d, g + h, leaf_size)
    padded = np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])
    return padded[: len(left), : right.shape[1]]


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise row inner products, with ``OVERFLOW`` where they overflow int64."""
    products = multiply(left, np.ascontiguousarray(right.T))
    norms = [np.linalg.norm(matrix.astype(float), axis=1) for matrix in (left, right)]
    if norms[0].max() * norms[1].max() >= 2**62:
        for i, j in np.argwhere(np.outer(*norms) >= 2**62):
            if left[i].astype(object) @ right[j].astype(object) != int(products[i, j]):
                products[i, j] = OVERFLOW
    return products


def _split_quadrants(matrix: np.ndarray) -> list[np.ndarray]:
    padded = np.pad(matrix, [(0, dim % 2) for dim in matrix.shape])
    return [
        quadrant for half in np.vsplit(padded, 2) for quadrant in np.hsplit(half, 2)
    ]
