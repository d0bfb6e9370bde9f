"""Vectorized word tokenization and shingling for blocks of texts."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeworks.llm.blocks import offsets_to_segment_ids

# A run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract an array of words from a text column."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to distribute unsigned 64-bit values uniformly."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


@dataclass(frozen=True)
class TokenizedTexts:
    """Word ``i`` is ``data[starts[i]:stops[i]]``; ``bounds`` delimits each text's word indices."""

    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def find(
        cls, data: bytes, text_offsets: np.ndarray, pattern: str = WORD_PATTERN
    ) -> TokenizedTexts:
        """Tokenize concatenated texts into words.

        ``pattern`` must be a repeated character class that treats all non-ASCII characters alike.
        """
        word_byte_table = bytes(
            bool(re.match(pattern, chr(byte))) for byte in range(256)
        )
        in_word = np.frombuffer(data.translate(word_byte_table), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, stops, np.searchsorted(starts, text_offsets))

    def places(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each given word's text index and its position within that text."""
        text_indices = np.searchsorted(self.bounds, word_indices, "right") - 1
        return text_indices, word_indices - self.bounds[text_indices]

    def remaining(self) -> np.ndarray:
        """Count the words from each word (inclusive) to the end of its text."""
        return self.bounds[1:][offsets_to_segment_ids(self.bounds)] - np.arange(
            len(self.starts)
        )

    def shingle_hashes(self, size: int) -> np.ndarray:
        """Hash the shingle of ``size`` words starting at each word; see :meth:`remaining`.

        Only a word's length and its first and last eight bytes are hashed, so equal hashes do not
        guarantee equal words.
        """
        byte_windows = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = (self.stops - self.starts).astype(np.uint64)
        excess_bits = 64 - 8 * np.minimum(lengths, 8)
        prefixes = byte_windows[self.starts] << excess_bits
        suffixes = byte_windows[np.maximum(self.starts, self.stops - 8)] << excess_bits
        word_hashes = mix64(mix64(prefixes + lengths) ^ suffixes)
        shingles = word_hashes.copy()
        for offset in range(1, size):
            shingles *= _GOLDEN_GAMMA
            shingles[:-offset] += word_hashes[offset:]
        return mix64(shingles)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop index of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]
