"""Count greedy WordPiece tokens in linear time without materializing them.

Based on Song et al., "Fast WordPiece Tokenization" (2021). Each word is scanned once against the
vocabulary trie. When a node has no edge for the next byte, greedy matching would emit some tokens
and continue with the remaining suffix. Both are precomputed: the node's failure link points to the
suffix, and the emitted tokens (failure pops) are stored only as a count.
"""

from __future__ import annotations

import string
from collections import deque
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from gaugeworks.llm.blocks import Block, map_texts, sum_segments
from gaugeworks.llm.vocabularies import CONTINUATION_PREFIX

_WORD_START, _WORD_MIDDLE, _STUCK = 0, 1, -1
_LETTER, _BLANK, _PUNCTUATION = 0, 1, 2
_BYTE_CLASSES = bytes(
    (
        _BLANK
        if c in string.whitespace
        else _PUNCTUATION if c in string.punctuation else _LETTER
    )
    for c in map(chr, range(256))
)
# Scripts written without spaces: Thai and Lao, Chinese and Japanese (including compatibility and
# full-width forms), emoji and supplementary ideographs.
_UNSPACED_CODE_POINT_RANGES = [
    (0x0E00, 0x0EFF),
    (0x3000, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF00, 0xFFFF),
    (0x1F000, 0x3FFFF),
]


class WordPieceCounter:
    """Token counter for a WordPiece vocabulary that prefixes continuation pieces with ``##``."""

    def __init__(self, pieces: Iterable[str]) -> None:
        self._edges: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces if piece}
        self._links, self._pops = [_STUCK] * len(self._edges), [0] * len(self._edges)
        queue = deque([_WORD_START, _WORD_MIDDLE])
        while queue:
            parent = queue.popleft()
            for byte, node in self._edges[parent].items():
                queue.append(node)
                link = self._links[parent]
                pops = self._pops[parent]
                while link != _STUCK and byte not in self._edges[link]:
                    link, pops = self._links[link], pops + self._pops[link]
                if node in terminal_nodes:
                    self._links[node], self._pops[node] = _WORD_MIDDLE, 1
                elif link != _STUCK:
                    self._links[node], self._pops[node] = self._edges[link][byte], pops

    def count(self, docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``carry`` columns plus ``n_words``, ``n_tokens`` and ``n_unknown`` per text.

        Words are split on ASCII whitespace. Each ASCII punctuation mark counts as a word, as does
        each character of a script written without spaces. There is no word length limit; a word
        that cannot be fully matched counts as one unknown token. Null texts have no words.
        """

        def count_tokens(block: Block) -> list:
            classes = np.frombuffer(block.data.translate(_BYTE_CLASSES), np.uint8)
            is_word_start = classes != _BLANK
            is_word_start[1:] &= (classes[1:] != _LETTER) | (classes[:-1] != _LETTER)
            starts, stops = _find_unspaced_characters(block.data)
            stops = stops[stops < len(is_word_start)]
            is_word_start[starts], is_word_start[stops] = True, classes[stops] != _BLANK
            chunks, inverse, offsets = block.distinct_chunks(is_word_start)
            words = [chunk.rstrip() for chunk in chunks]
            is_word = np.array([*map(bool, words)], np.int64)
            n_pieces = np.array([*map(self.n_pieces, words)], np.int64)
            is_unk = is_word * (n_pieces == 0)
            return [
                sum_segments(n[inverse], offsets)
                for n in (is_word, n_pieces + is_unk, is_unk)
            ]

        return map_texts(
            docs, count_tokens, "n_words long, n_tokens long, n_unknown long", carry
        )

    def n_pieces(self, word: bytes) -> int:
        """Count a word's pieces using longest-match-first, or return 0 if matching fails."""
        edges = self._edges
        links = self._links
        pops = self._pops
        node, total = _WORD_START, 0
        for byte in word:
            while (child := edges[node].get(byte)) is None:
                node, total = links[node], total + pops[node]
                if node == _STUCK:
                    return 0
            node = child
        while node > _WORD_MIDDLE:
            node, total = links[node], total + pops[node]
        return 0 if node == _STUCK else total

    def _insert(self, piece: str) -> int:
        stem = piece.removeprefix(CONTINUATION_PREFIX) or piece
        node = _WORD_START if stem == piece else _WORD_MIDDLE
        for byte in stem.encode():
            node = self._edges[node].setdefault(byte, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node


def _find_unspaced_characters(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return start and stop byte offsets of characters from scripts written without spaces.

    The first two UTF-8 bytes are enough to identify these characters.
    """
    codes = np.frombuffer(data, np.uint8)
    starts = np.flatnonzero(codes[:-1] >= 0xE0)
    prefixes = codes[starts].astype(int) << 8 | codes[starts + 1]
    mask = np.zeros(len(starts), bool)
    for bounds in _UNSPACED_CODE_POINT_RANGES:
        low, high = (
            int.from_bytes(chr(code_point).encode()[:2]) for code_point in bounds
        )
        mask |= (low <= prefixes) & (prefixes <= high)
    return starts[mask], starts[mask] + 3 + (codes[starts[mask]] >= 0xF0)
