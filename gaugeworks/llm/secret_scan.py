"""Secret detection and redaction using regex patterns and a random-string classifier.

Two character-level Markov models are trained on labelled samples: one on random strings and one on
ordinary identifiers. A long token is flagged if it is much more likely under the random model. This
detects keys in unknown formats and avoids the false positives of entropy tests on long identifiers.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.lineage import materialize
from gaugeworks.llm.blocks import Block, map_blocks, map_texts

RANDOM_KIND = "random"
PLACEHOLDER = "[SECRET]"

# Maps each kind to its regex and minimum secret length. Shorter matches are dropped.
PATTERNS = {
    "assign": (
        r"(?ai)(?:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?"
        r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(?P<secret>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<secret>[0-9a-f]{24,})", 24),
}

_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHARACTER_PATTERN = "[A-Za-z0-9+/_-]"
# The state is the previous two characters. An extra symbol represents all non-token characters.
_TRANSITION_SHAPE = (len(_ALPHABET) + 1,) * 3
_BYTE_TO_SYMBOL = bytes(_ALPHABET.find(chr(byte)) + 1 for byte in range(256))
_PRIOR_COUNT = 20

_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
)
# Words that are common in identifiers, paths and config keys but may be missing from prose.
_CODE_WORDS = """
    abstract account application async authentication backup buffer build cache callback client
    collection com config connection context controller count create customer data database default
    description development docs download element environment error event example exception export
    factory field file format function get group handler html http id image import index input
    instance interface item java json key length lib library list local log main manager max message
    method model module name network number object option org output package page parameter path
    policy process product project property provider public python query queue read request resource
    response result schema security server service session set size source src start status storage
    stream string system table test thread timeout type update url user util value version view
    window worker write xml
""".split()
_SHORT_WORDS = (
    "and as by db for from in io is of on or py sql tmp to ui v2 with".split()
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets using per-transition random-to-ordinary ``log_ratios``, in nats.

    Tokens with at least ``min_length`` characters, including a letter, are classified. A token is
    flagged if its mean log ratio exceeds ``min_log_ratio``, or if a substring's cumulative excess
    over that threshold is above ``min_surplus``, as with a key at the end of an ordinary path.
    """

    log_ratios: np.ndarray
    min_length: int = 16
    min_log_ratio: float = 0.5
    min_surplus: float = 20.0

    @classmethod
    def fit(cls, samples: DataFrame) -> SecretScanner:
        """Train on the ``sample`` and ``is_secret`` columns, ignoring unlabelled rows.

        If either class has no samples, only the regex patterns detect secrets.
        """

        def count_transitions(block: Block) -> list:
            labels = np.repeat(
                block.rows["label"].to_numpy(), np.diff(block.bounds) + 2
            )
            transitions = _encode_transitions(
                b"".join(sample + b"  " for sample in block.texts())
            )
            cells = (labels * np.prod(_TRANSITION_SHAPE) + transitions)[
                transitions % _TRANSITION_SHAPE[-1] > 0
            ]
            return [*np.unique(cells, return_counts=True)]

        labelled = samples.select(
            "sample", F.col("is_secret").cast("int").alias("label")
        ).dropna()
        block_counts = map_blocks(
            labelled, count_transitions, "cell long, n long", ["label"], "sample"
        )
        cells, totals = block_counts.groupBy("cell").sum("n").toArrow().columns
        counts = np.zeros((2, *_TRANSITION_SHAPE))
        counts.flat[cells.to_numpy()] = totals.to_numpy()
        ordinary_counts, secret_counts = (
            counts if counts[0].any() and counts[1].any() else np.zeros_like(counts)
        )
        return cls(
            np.log(
                _fit_markov_chain(secret_counts) / _fit_markov_chain(ordinary_counts)
            )
            .astype(np.float32)
            .ravel()
        )

    def scan(
        self,
        docs: DataFrame,
        carry: Sequence[str] = ("doc_id",),
        whole_matches: bool = False,
    ) -> DataFrame:
        """Return the ``carry`` columns and the ``spans`` from :meth:`find`, empty for null text."""
        schema = "spans array<struct<kind: string, start: int, end: int>>"
        find_spans = partial(self.find, whole_matches=whole_matches)
        return map_texts(
            docs, lambda block: [[*map(find_spans, block.strings())]], schema, carry
        )

    def redact(self, docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``carry`` columns and ``text`` with secrets replaced by a placeholder.

        Overlapping spans are merged. Text without secrets is unchanged, but null becomes empty.
        """

        def redact_text(text: str) -> str:
            parts, cursor = [], 0
            for _, start, end in self.find(text):
                if start >= cursor:
                    parts += [text[cursor:start], PLACEHOLDER]
                cursor = max(cursor, end)
            return "".join([*parts, text[cursor:]])

        return map_texts(
            docs,
            lambda block: [[*map(redact_text, block.strings())]],
            "text string",
            carry,
        )

    def find(self, text: str, whole_matches: bool = False) -> list[Span]:
        """Return each secret's ``(kind, start, end)`` in code points, ordered by start, then kind.

        Spans of different kinds may overlap. An assignment's span covers only the value; with
        ``whole_matches`` it starts at the name instead, which is useful for reporting.
        Random-looking tokens are included unless fully covered by regex matches.
        """
        spans, covered = [], bytearray(len(text))
        for kind, (pattern, min_length) in PATTERNS.items():
            for match in re.finditer(pattern, text):
                if len(match["secret"]) >= min_length:
                    start, end = match.span(0 if whole_matches else "secret")
                    spans.append((kind, start, end))
                    covered[start:end] = b"\1" * (end - start)
        for token in re.finditer(
            f"{_TOKEN_CHARACTER_PATTERN}{{{self.min_length},}}", text
        ):
            if covered.count(0, *token.span()) and self.looks_random(token[0]):
                spans.append((RANDOM_KIND, *token.span()))
        return sorted(spans, key=lambda span: span[1])

    def looks_random(self, token: str) -> bool:
        """Return whether the whole token or any substring is classified as random."""
        transitions = _encode_transitions(token.encode())
        # Score each distinct transition once to avoid flagging placeholders such as "xxxxxxxx".
        first_indices = np.sort(np.unique(transitions, return_index=True)[1])
        cumulative_scores = np.cumsum([0, *self.log_ratios[transitions[first_indices]]])
        is_random_token = cumulative_scores[-1] > self.min_log_ratio * len(token)
        surplus = cumulative_scores - self.min_log_ratio * np.arange(
            len(cumulative_scores)
        )
        has_random_substring = (
            surplus - np.minimum.accumulate(surplus)
        ).max() > self.min_surplus
        has_letter = token.lower() != token.upper()
        return has_letter and (is_random_token or has_random_substring)


def bootstrap_samples(
    docs: DataFrame, n_docs: int = 5000, pairs_per_doc: int = 40
) -> DataFrame:
    """Generate synthetic labelled samples from about ``n_docs`` documents of an unlabelled corpus.

    Each document yields ``pairs_per_doc`` identifiers and as many random keys. Identifiers use its
    own words or common programming words in typical naming styles. The output is deterministic.
    """

    def generate_doc_samples(text: str) -> Iterator[str]:
        rng = random.Random(text)
        doc_words = re.findall(
            r"(?<![A-Za-z0-9])[A-Za-z][a-z]{1,30}(?![A-Za-z0-9])", text
        )
        for _ in range(pairs_per_doc):
            words = doc_words if doc_words and rng.random() < 0.75 else _CODE_WORDS
            yield _identifier(rng.choices(words, k=rng.randint(2, 4)), rng)
            yield "".join(rng.choices(rng.choice(_KEY_ALPHABETS), k=32))

    def generate_block_samples(block: Block) -> list:
        samples = [
            sample for text in block.strings() for sample in generate_doc_samples(text)
        ]
        return [samples, np.arange(len(samples)) % 2 == 1]

    hash_bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(docs.count(), 1)))
    sampled_docs = docs.filter(hash_bucket < n_docs)
    return materialize(
        map_blocks(
            sampled_docs, generate_block_samples, "sample string, is_secret boolean"
        )
    )


def _identifier(words: list[str], rng: random.Random) -> str:
    # Random letters simulate abbreviations and words from other languages.
    if rng.random() < 0.3:
        words[0] = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 10)))
    if rng.random() < 0.2:
        words.append(str(rng.randrange(10 ** rng.randint(1, 8))))
    if rng.random() < 0.3:
        words.insert(1, rng.choice(_SHORT_WORDS))
    case_fn = rng.choice(
        [str.lower, str.lower, str.upper, str.capitalize, str.capitalize]
    )
    name = rng.choice(["", "", "_", "_", "-", "/"]).join(map(case_fn, words))
    if case_fn is str.capitalize and rng.random() < 0.5:
        name = name[0].lower() + name[1:]
    return rng.choice(["{}"] * 12 + ["_{}", "/{}", "--{}", "__{}__"]).format(name)


def _encode_transitions(token: bytes) -> np.ndarray:
    symbols = np.frombuffer((b"  " + token).translate(_BYTE_TO_SYMBOL), np.uint8)
    return np.ravel_multi_index(
        (symbols[:-2], symbols[1:-1], symbols[2:]), _TRANSITION_SHAPE
    )


def _fit_markov_chain(counts: np.ndarray) -> np.ndarray:
    """Estimate transition probabilities, smoothed recursively towards the lower-order model."""
    lower_order = (
        _fit_markov_chain(counts.sum(axis=0)) if counts.ndim > 1 else 1 / len(counts)
    )
    return (counts + _PRIOR_COUNT * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + _PRIOR_COUNT
    )
