"""Tokenization into sentences of distinct words, per text or vectorized over a block."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugeworks.llm.blocks import lengths_to_offsets

_LETTER_PATTERN = r"[^\W_]"
_SENTENCE_END_PATTERN = re.compile(r"[.!?\r\n](?:(?<=[\r\n])|\s)")
_MAX_WORD_LETTERS = 64
_WORD_PATTERN = re.compile(f"{_LETTER_PATTERN}{{1,{_MAX_WORD_LETTERS}}}")
# Matches a word obfuscated with spaces or punctuation, such as "w o r d" or "wo.rd".
_OBFUSCATED_WORD_PATTERN = re.compile(
    rf"(?<!{_LETTER_PATTERN}){_LETTER_PATTERN}(?:(?: {_LETTER_PATTERN}\b){{2,}}|{_LETTER_PATTERN}*+(?:(?:[^\w\s]|_){_LETTER_PATTERN}++)+)"
)
_MAX_SENTENCE_WORDS = 40


def tokenize_sentences(text: str) -> Iterator[list[str]]:
    """Yield each sentence's distinct lowercase words, plus any deobfuscated forms.

    Overlong words and sentences are split into chunks so that their content is not diluted.
    """
    for sentence in _SENTENCE_END_PATTERN.split(text.lower()):
        words = _try_fast_tokenize(sentence) or _tokenize_words(sentence)
        for start in range(0, len(words), _MAX_SENTENCE_WORDS):
            yield list(dict.fromkeys(words[start : start + _MAX_SENTENCE_WORDS]))


@dataclass(frozen=True)
class EncodedSentences:
    """Dictionary-encoded output of :func:`tokenize_sentences` for a batch of texts.

    ``codes`` index into the ``words`` vocabulary. ``bounds`` holds the sentence offsets into
    ``codes``, and ``text_bounds`` holds the text offsets into the sentences.
    """

    words: list[str]
    codes: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> EncodedSentences:
        """Encode texts, using the word regexes only where words may be obfuscated or overlong."""
        sentences_by_text = [
            _SENTENCE_END_PATTERN.split(text.lower()) for text in texts
        ]
        sentences = [*chain.from_iterable(sentences_by_text)]
        for sentence_id in _find_irregular_sentences(
            *_encode_tokens(sentences)
        ).tolist():
            sentences[sentence_id] = " ".join(_tokenize_words(sentences[sentence_id]))
        vocabulary, codes, sentence_ids = _encode_tokens(sentences)
        starts = lengths_to_offsets(np.bincount(sentence_ids, minlength=len(sentences)))
        is_chunk_start = (
            np.arange(len(codes)) - starts[sentence_ids]
        ) % _MAX_SENTENCE_WORDS == 0
        first_indices = np.sort(
            np.unique(np.cumsum(is_chunk_start) << 32 | codes, return_index=True)[1]
        )
        bounds = np.append(
            np.flatnonzero(is_chunk_start[first_indices]), len(first_indices)
        )
        text_bounds = np.searchsorted(
            sentence_ids[is_chunk_start],
            lengths_to_offsets([*map(len, sentences_by_text)]),
        )
        return cls(vocabulary, codes[first_indices], bounds, text_bounds)

    def __getitem__(self, number: int) -> list[str]:
        start, stop = self.bounds[number : number + 2]
        return [self.words[code] for code in self.codes[start:stop]]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of word weights for each sentence."""
        return np.add.reduceat(weights[self.codes], self.bounds[:-1])


def _encode_tokens(sentences: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Split on whitespace and return the vocabulary and each token's code and sentence index."""
    normalized = pc.replace_substring(pa.array(sentences, pa.large_string()), ", ", " ")
    token_lists = pc.ascii_split_whitespace(normalized)
    is_token = pc.not_equal(token_lists.values, "")
    encoded = token_lists.values.filter(is_token).dictionary_encode()
    sentence_ids = pc.list_parent_indices(token_lists).filter(is_token).to_numpy()
    return (
        np.asarray(encoded.dictionary).tolist(),
        encoded.indices.to_numpy(),
        sentence_ids,
    )


def _find_irregular_sentences(
    vocabulary: list[str], codes: np.ndarray, sentence_ids: np.ndarray
) -> np.ndarray:
    """Return the indices of sentences that whitespace splitting may tokenize incorrectly."""
    lengths = np.fromiter(map(len, vocabulary), np.int64)
    is_word = np.fromiter(map(str.isalnum, vocabulary), bool) & (
        lengths <= _MAX_WORD_LETTERS
    )
    letter_spaced_ids = np.flatnonzero(
        np.bincount(sentence_ids[(lengths == 1)[codes]]) >= 3
    )
    return np.union1d(sentence_ids[~is_word[codes]], letter_spaced_ids)


def _tokenize_words(sentence: str) -> list[str]:
    deobfuscated = (
        "".join(_WORD_PATTERN.findall(match))
        for match in _OBFUSCATED_WORD_PATTERN.findall(sentence)
    )
    return _WORD_PATTERN.findall(" ".join([sentence, *deobfuscated]))


def _try_fast_tokenize(sentence: str) -> list[str] | None:
    """Tokenize without the slower regexes, or return None if a word may be obfuscated or overlong."""
    words = sentence.replace(", ", " ").split()
    lengths = [*map(len, words)]
    is_plain = (
        "".join(words).isalnum()
        and lengths.count(1) < 3
        and max(lengths) <= _MAX_WORD_LETTERS
    )
    return words if is_plain else None
