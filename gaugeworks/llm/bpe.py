"""Byte-pair encoding by backtracking, and decoding through an offset table.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that the pair's text encodes to the same two tokens. No merges therefore need to be applied.
The encoder takes the longest Aho-Corasick match, tries shorter tokens while it is incompatible with
the previous token, and backtracks if none fits. Each position is abandoned at most once, so it runs
in linear time. Based on van Antwerpen and Neubeck, "So many tokens, so little time" (2024).
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.blocks import (
    BLOCK_BYTES,
    Block,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    slice_by_size,
)
from gaugeworks.llm.vocabularies import BytePairVocabulary

# Code point offset that maps a word-final character to a symbol outside the byte-level alphabet.
_WORD_END = 0x400


class _BoundedCache(dict):
    """A cache that computes missing values on demand and evicts its newest half when full.

    Frequent keys tend to be inserted first, so they survive eviction.
    """

    MAX_ENTRIES = 500_000

    def __init__(self, compute: Callable) -> None:
        super().__init__()
        self.compute = compute

    def __missing__(self, key: Sequence) -> object:
        if len(self) >= self.MAX_ENTRIES:
            for _ in range(self.MAX_ENTRIES // 2):
                self.popitem()
        value = self.compute(key)
        if len(key) <= 64:
            self[key] = value
        return value


class BacktrackingEncoder:
    """Encodes a single word, with the same result as applying ``merges`` in rank order."""

    def __init__(
        self, vocab: dict[str, int], merges: Sequence[Sequence[str]], word_end: str = ""
    ):
        self.word_end = word_end
        self.merge_ranks = {
            (vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)
        }
        # Maps each token id to the (rank, left id, right id) of the merge that produces it.
        self.origins = {
            token_id: (-1, token_id, token_id)
            for t, token_id in vocab.items()
            if len(self._symbols(t)) == 1
        }
        for rank, (a, b) in enumerate(merges):
            pair = vocab[a], vocab[b]
            if all(token_id in self.origins for token_id in pair) and self._stay_apart(
                pair, rank
            ):
                self.origins[vocab[a + b]] = (rank, *pair)
        reachable = {
            self._symbols(t): token_id
            for t, token_id in vocab.items()
            if token_id in self.origins
        }
        self.lengths = [0] * (max(vocab.values()) + 1)
        self.next_shorter: list[int | None] = [None] * len(self.lengths)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for symbols, token_id in reachable.items():
            self.automaton.add_word(symbols, token_id)
            self.lengths[token_id] = len(symbols)
            prefixes = (symbols[:length] for length in range(len(symbols) - 1, 0, -1))
            self.next_shorter[token_id] = next(
                (reachable[p] for p in prefixes if p in reachable), None
            )
        self.automaton.make_automaton()
        self.compatible = _BoundedCache(self._stay_apart)

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a word that is already mapped to the vocabulary's alphabet."""
        symbols = self._symbols(word + self.word_end)
        end = len(word)
        lengths = self.lengths
        compatible = self.compatible
        next_shorter = self.next_shorter
        longest_match: list[int | None] = [None] * (end + 1)
        for match_end, token in self.automaton.iter(symbols):
            longest_match[match_end + 1 - lengths[token]] = token
        tokens: list[int] = []
        dead_ends, pos, token = set(), 0, longest_match[0]
        while pos < end:
            if token is None:
                dead_ends.add(pos)
                pos -= lengths[tokens[-1]]
                token = next_shorter[tokens.pop()]
            elif pos + lengths[token] in dead_ends or (
                pos and not compatible[tokens[-1], token]
            ):
                token = next_shorter[token]
            else:
                tokens.append(token)
                pos += lengths[token]
                token = longest_match[pos]
        return tokens

    def _stay_apart(self, pair: tuple[int, int], rank_limit: float = math.inf) -> bool:
        """Check that no cross-boundary merge applies first, undoing both tokens' merges in reverse."""
        left, right = pair
        while self.merge_ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_edge = self.origins[left]
            right_rank, right_edge, _ = self.origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_edge
            elif right_rank >= 0:
                # Rank ties go to the leftmost merge, which here is the cross-boundary one.
                rank_limit, right = right_rank + 1, right_edge
            else:
                return True
        return False

    def _symbols(self, token: str) -> str:
        stem = token.removesuffix(self.word_end)
        return (
            stem[:-1] + chr(ord(stem[-1]) + _WORD_END)
            if stem and stem != token
            else token
        )


class BytePairCodec:
    """Encodes and decodes texts as the ``tokenizers`` library does with a byte-level BPE file.

    Special tokens in a text are recognised, and none are added or skipped.
    """

    def __init__(self, path: str | Path) -> None:
        self._vocabulary = vocab = BytePairVocabulary(path)
        encoder = BacktrackingEncoder(vocab.ids, vocab.merges, vocab.word_end)

        def encode_chunk(chunk: bytes) -> bytes:
            ids: list[int] = []
            for word in vocab.words(chunk.decode()):
                ids += encoder.encode(vocab.in_alphabet(word))
            return array("i", ids).tobytes()

        self._chunk_ids = _BoundedCache(encode_chunk)
        # An Arrow array is one buffer of bytes and a table of offsets into it.
        self._spellings = pa.array(vocab.spellings(), pa.binary())

    def encode(self, docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``carry`` columns and each text's untruncated token ``ids`` (empty for null)."""
        return map_texts(
            docs, lambda block: [self._encode(block)], "ids array<int>", carry
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids. Returns null for a null array or any null or unknown id."""

        @F.arrow_udf("string")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                sizes = batch.value_lengths().fill_null(0).to_numpy()
                yield from (
                    self._decode(batch[row_slice])
                    for row_slice in slice_by_size(sizes, BLOCK_BYTES)
                )

        return decoded(ids)

    def round_trip(
        self, docs: DataFrame, carry: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the result of :meth:`encode` plus the ``decoded`` text, computed in one pass."""

        def encode_and_decode(block: Block) -> list:
            ids = self._encode(block)
            return [ids, self._decode(ids)]

        return map_texts(
            docs, encode_and_decode, "ids array<int>, decoded string", carry
        )

    def _encode(self, block: Block) -> pa.ListArray:
        split_texts = [[*self._vocabulary.stretches(text)] for text in block.strings()]
        segments, special_ids = zip(*chain.from_iterable(split_texts))
        ids, offsets = self._encode_plain([*map(str.encode, segments)])
        special_counts = [*map(len, special_ids)]
        ids = np.insert(
            ids,
            np.repeat(offsets[1:], special_counts),
            [*chain.from_iterable(special_ids)],
        )
        offsets = offsets + lengths_to_offsets(special_counts)
        return to_list_array(ids, offsets[lengths_to_offsets([*map(len, split_texts)])])

    def _encode_plain(self, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for normalized segments, encoding each distinct chunk once."""
        block = Block(
            b"".join(segments),
            lengths_to_offsets([*map(len, segments)]),
            pa.record_batch({}),
        )
        chunks, chunk_indices, offsets = block.distinct_chunks(
            self._vocabulary.safe_cuts(block.data)
        )
        encoded = [*map(self._chunk_ids.__getitem__, chunks)]
        flat_ids = np.frombuffer(b"".join(encoded), np.int32)
        ids = to_list_array(
            flat_ids, lengths_to_offsets([*map(len, encoded)]) // flat_ids.itemsize
        ).take(chunk_indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]

    def _decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        token_bytes = to_list_array(self._spellings.take(valid_ids), offsets)
        joined = pc.if_else(
            ids.is_valid(), pc.binary_join(token_bytes, self._vocabulary.joint), None
        )
        texts = [text and text.decode(errors="replace") for text in joined.to_pylist()]
        return pa.array(texts, pa.string())
