"""Load the vocabularies of pretrained tokenizers."""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial
from itertools import zip_longest
from pathlib import Path

import numpy as np
import regex
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, pre_tokenizers

BPE_FILE = "word_bpe_49k.json"
WORD_PIECE_FILE = "piece_bpe_32k.model"

# Prefix of a WordPiece token that continues a word.
CONTINUATION_PREFIX = "##"

# Pre-tokenization pattern for byte-level tokenizers that do not specify one.
_DEFAULT_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Pre-tokenization pattern that drops whitespace, and the normalizer it makes redundant.
_BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
# Character classes that the two patterns distinguish. All other characters are class 0.
_LETTER, _NUMBER, _SPACE, _RECENT = 1, 2, 3, 4
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}+", _NUMBER: r"\p{N}+", _SPACE: r"\s+"}
# Byte-level BPE maps printable bytes to themselves and the rest to code points from U+0100 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = [
    256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b
    for b in range(256)
]
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def get_tokenizer_path(filename: str, folder: str | Path | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``.

    Only the driver needs the file; tasks receive the lookup tables built from it.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return Path(folder, filename)


def load_sentencepiece_vocabulary(path: str | Path) -> list[str]:
    """Load a SentencePiece vocabulary in WordPiece form. Any single character may start a word."""
    model = SentencePieceProcessor(model_file=str(path))
    pieces = set()
    for piece_id in range(len(model)):
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            piece = model.id_to_piece(piece_id)
            stem = piece.removeprefix("\N{LOWER ONE EIGHTH BLOCK}")
            pieces.add(CONTINUATION_PREFIX + piece if stem == piece else stem)
            if len(stem) == 1:
                pieces.add(stem)
    return sorted(pieces - {""})


class BytePairVocabulary:
    """Merges and pre-tokenization rules loaded from a byte-level BPE ``tokenizers`` file.

    Files with unsupported steps are rejected. The ``tokenizers`` library has its own Unicode
    tables, which match Python's only for older characters. Normalization and splitting are
    therefore delegated to it for text with characters newer than Unicode 3.2 or outside the Basic
    Multilingual Plane (BMP).
    """

    def __init__(self, path: str | Path) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        decoder = (spec["decoder"] or {}).get("type")
        if "merges" not in model or any(map(model.get, _UNSUPPORTED_OPTIONS)):
            raise ValueError(f"{path} is not a plain BPE tokenizer.")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"The decoder {decoder} is not supported.")
        self.ids: dict[str, int] = model["vocab"]
        self.merges = [
            m.split(" ") if isinstance(m, str) else m for m in model["merges"]
        ]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        # Without a decoder, the raw token strings are joined with spaces.
        self.joint = b"" if decoder else b" "
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = map(regex.escape, sorted(self._special, key=len, reverse=True))
        self._around_special = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")
        pattern = _get_word_pattern(
            _flatten_steps(spec["pre_tokenizer"], "pretokenizers")
        )
        steps = _flatten_steps(spec["normalizer"], "normalizers")
        if pattern == _BARE_WORD_PATTERN and [
            s for s in steps if s["type"] == "Replace"
        ] == [_COLLAPSE_WHITESPACE]:
            steps.remove(_COLLAPSE_WHITESPACE)
        self._normalizers = [*map(_build_normalizer, steps)]
        self._word = regex.compile(pattern)
        self._recent = _recent_unicode_pattern()
        self._own_normalizer = (
            Tokenizer.from_file(str(path)).normalizer if steps else None
        )
        self._own_splitter = pre_tokenizers.Split(
            Regex(pattern), "removed", invert=True
        )
        is_known_pattern = pattern in (_DEFAULT_WORD_PATTERN, _BARE_WORD_PATTERN)
        self._kinds = (
            _build_char_class_table(self._recent) if is_known_pattern else None
        )

    def stretches(self, text: str) -> Iterator[tuple[str, list[int]]]:
        """Yield each normalized segment with the ID of the special token after it, if any."""
        parts = self._around_special.split(text)
        for segment, special_token in zip_longest(parts[::2], parts[1::2]):
            if self._normalizers and self._has_recent(segment):
                segment = self._own_normalizer.normalize_str(segment)
            else:
                for normalize in self._normalizers:
                    segment = normalize(segment)
            yield segment, [self._special[special_token]] if special_token else []

    def safe_cuts(self, normalized: bytes) -> np.ndarray:
        """Flag the UTF-8 byte offsets where a segment can be split without changing its words.

        A word only crosses a character class boundary after whitespace or an apostrophe.
        Tokenizers with a custom pre-tokenization pattern get no split points.
        """
        split_mask = np.zeros(len(normalized), bool)
        if self._kinds is not None:
            code_points = np.frombuffer(normalized.decode().encode("utf-32-le"), "<u4")
            classes = self._kinds[code_points]
            is_split = np.zeros(len(code_points), bool)
            ends_word = (
                (classes != _SPACE) & (classes != _RECENT) & (code_points != ord("'"))
            )
            is_split[1:] = (
                (classes[1:] != classes[:-1])
                & ends_word[:-1]
                & (classes[1:] != _RECENT)
            )
            split_mask[np.frombuffer(normalized, np.uint8) >> 6 != 0b10] = is_split
        return split_mask

    def words(self, normalized: str) -> list[str]:
        """Pre-tokenize a segment, or a chunk between safe split points, into words."""
        if self._has_recent(normalized):
            return [word for word, _ in self._own_splitter.pre_tokenize_str(normalized)]
        return self._word.findall(normalized)

    @staticmethod
    def in_alphabet(word: str) -> str:
        """Map each UTF-8 byte of a word to its symbol in the byte-level alphabet."""
        return word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)

    def spellings(self) -> list[bytes | None]:
        """Return the decoded bytes of each token, indexed by token ID."""
        to_byte = {symbol: byte for byte, symbol in enumerate(_BYTE_TO_CODE_POINT)}
        id_to_bytes = {
            token_id: (
                token.encode()
                if self.joint
                else token.translate(to_byte).encode("latin-1")
            )
            for token, token_id in self.ids.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        return [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)]

    def _has_recent(self, text: str) -> bool:
        return not text.isascii() and bool(self._recent.search(text))


def _recent_unicode_pattern() -> re.Pattern:
    bmp_chars = map(chr, range(0x10000))
    recent_chars = "".join(
        c for c in bmp_chars if unicodedata.ucd_3_2_0.category(c) == "Cn"
    )
    return re.compile(f"[{recent_chars}\U00010000-\U0010ffff]+")


def _build_char_class_table(recent_pattern: re.Pattern) -> np.ndarray:
    """Build a lookup table from code point to character class."""
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    classes = np.zeros(len(characters), np.uint8)
    patterns = {
        class_id: regex.compile(pattern)
        for class_id, pattern in _CHAR_CLASS_PATTERNS.items()
    }
    for class_id, pattern in {**patterns, _RECENT: recent_pattern}.items():
        for run in pattern.finditer(characters):
            classes[run.start() : run.end()] = class_id
    return classes


def _flatten_steps(step: dict | None, children_key: str) -> list[dict]:
    return step.get(children_key, [step]) if step else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.compile(pattern).sub, content.replace("\\", r"\\"))
        case {"type": "Lowercase"}:
            # Lowercase per character: str.lower() alone would use final sigma at the end of a word.
            return lambda text: text.replace("Σ", "σ").lower()
    raise ValueError(f"The normalizer {step} is not supported.")


def _get_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _DEFAULT_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"The pre-tokenizer {steps} is not supported.")
