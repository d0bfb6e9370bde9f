"""The gap-weighted subsequence kernel on words (Lodhi et al., 2002).

Word similarity is based on shared subsequences, which need not be contiguous. Each skipped
character applies a decay factor, so inserting a character only slightly reduces a word's
similarity to the original.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np

from gaugeworks.llm.blocks import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_by_size,
)
from gaugeworks.llm.words import mix64

_CHARS_PER_CHUNK = 2048
# Bits of a 64-bit key used for the subsequence hash. The rest hold the word's index in its chunk.
_HASH_BITS = 48


@dataclass(frozen=True)
class SubsequenceKernel:
    """Compares subsequences of ``order`` characters with at most ``max_skips`` skipped characters.

    Both word boundaries count as characters. Each skip multiplies the weight by ``decay``. The
    kernel is normalized to 1 for identical words and raised to ``power`` to damp partial matches.
    """

    order: int = 3
    max_skips: int = 2
    decay: float = 0.7
    power: int = 3

    def spectra(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse unit vectors as COO arrays of word index, subsequence hash and weight."""
        padded_text = "".join(f" {word} " for word in words).encode("utf-32-le")
        char_hashes = mix64(np.frombuffer(padded_text, np.uint32).astype(np.uint64))
        offsets = lengths_to_offsets([len(word) + 2 for word in words])
        char_word_ids = offsets_to_segment_ids(offsets)
        remaining_chars = offsets[1:][char_word_ids] - np.arange(len(char_hashes))
        keys, weights = [], []
        for char_offsets in combinations(
            range(1, self.order + self.max_skips), self.order - 1
        ):
            starts = np.flatnonzero(remaining_chars > char_offsets[-1])
            hashes = char_hashes[starts]
            for char_offset in char_offsets:
                hashes = hashes * np.uint64(31) + char_hashes[starts + char_offset]
            keys.append(
                char_word_ids[starts].astype(np.uint64) << _HASH_BITS
                | hashes >> 64 - _HASH_BITS
            )
            weights.append(
                np.full(len(starts), self.decay ** (char_offsets[-1] + 1 - self.order))
            )
        keys, inverse_indices = np.unique(np.concatenate(keys), return_inverse=True)
        weights = np.bincount(inverse_indices, np.concatenate(weights))
        word_ids = (keys >> _HASH_BITS).astype(np.int64)
        norms = np.sqrt(np.bincount(word_ids, weights**2))
        return word_ids, keys & np.uint64(2**_HASH_BITS - 1), weights / norms[word_ids]


class LandmarkIndex:
    """Inverted index from subsequences to landmark words, for batch kernel evaluation."""

    def __init__(self, kernel: SubsequenceKernel, words: Sequence[str]) -> None:
        self.kernel, self.words = kernel, list(words)
        word_ids, subsequences, weights = kernel.spectra(self.words)
        sort_order = np.argsort(subsequences)
        # A sentinel greater than every hash keeps binary search results in bounds.
        entries = np.append(subsequences, np.uint64(2**_HASH_BITS))
        self._subsequences, self._sizes = np.unique(entries, return_counts=True)
        self._firsts = lengths_to_offsets(self._sizes)
        self._numbers = word_ids[sort_order]
        self._weights = weights[sort_order]

    def likeness(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in row chunks of bounded size."""
        lengths = np.array([len(word) + 2 for word in words], np.int64)
        n_landmarks = len(self.words)
        for chunk in slice_by_size(lengths, _CHARS_PER_CHUNK):
            word_ids, subsequences, weights = self.kernel.spectra(words[chunk])
            positions = np.searchsorted(self._subsequences, subsequences)
            counts = self._sizes[positions] * (
                self._subsequences[positions] == subsequences
            )
            shifts = self._firsts[positions] - lengths_to_offsets(counts)[:-1]
            posting_indices = np.repeat(shifts, counts) + np.arange(counts.sum())
            flat_indices = (
                np.repeat(word_ids * n_landmarks, counts)
                + self._numbers[posting_indices]
            )
            products = np.repeat(weights, counts) * self._weights[posting_indices]
            n_rows = chunk.stop - chunk.start
            cosines = np.bincount(flat_indices, products, n_rows * n_landmarks).astype(
                np.float32
            )
            yield reduce(np.multiply, [cosines] * self.kernel.power).reshape(
                n_rows, n_landmarks
            )

    def weigh(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Return each word's sum of landmark kernel values, weighted by ``coefficients``."""
        return np.concatenate(
            [[], *(rows @ coefficients for rows in self.likeness(words))]
        )

    def nystroem_map(self) -> np.ndarray:
        """Return the Nystroem projection from kernel values to features (Williams, Seeger 2001).

        The inner product of two words' features approximates their kernel value, and is exact if
        either word is a landmark.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.vstack([*self.likeness(self.words)]).astype(float)
        )
        is_significant = eigenvalues > 1e-6 * eigenvalues[-1]
        return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
