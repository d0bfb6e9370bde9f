"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1 and -1 bits. For each bit, a naive Bayes classifier over
hashed character n-grams separates the +1 languages from the -1 languages. A text is assigned to the
codeword nearest to the classifiers' margins, which tolerates a few wrong bits. Decoding is
loss-weighted, following Escalera et al., "On the Decoding Process in Ternary Error-Correcting
Output Codes" (2010): each bit is weighted by its classifier's training accuracy on that language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.lineage import materialize
from gaugeworks.llm.blocks import (
    Block,
    map_blocks,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_GRAM_SIZES = (2, 3, 4)
_FEATURE_BITS = 17
_N_FEATURES = 1 << _FEATURE_BITS
_SMOOTHING = 0.1 / _N_FEATURES
_MULTIPLIER = np.uint32(0x9E3779B1)
# Margins are averaged over n-grams. Adding this pseudo-count lowers confidence for short texts.
_MIN_NGRAMS = 10


def _build_lowercase_table() -> np.ndarray:
    """Map code points to lowercase letters or 0. Unicode has no letters beyond its fourth plane."""
    characters = map(chr, range(4 << 16))
    return np.array(
        [ord(c.lower()[0]) if c.isalpha() else 0 for c in characters], np.uint32
    )


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC language classifier.

    ``codewords`` and ``bit_weights`` have one row per language; ``classifiers`` has one per bit.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    classifiers: np.ndarray
    bit_weights: np.ndarray
    letters: np.ndarray = field(default_factory=_build_lowercase_table, repr=False)

    def identify(
        self,
        docs: DataFrame,
        min_score: float = 0.05,
        carry: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Predict each document's language from its text alone.

        Returns the ``carry`` columns plus ``lang_pred``, ``score`` and ``ambiguous``. ``score`` is
        the relative gap between the lowest and second-lowest loss, from 0 to 1, and a text scoring
        below ``min_score`` is ambiguous. Ties go to the language that sorts first. Null texts and
        texts without letters get ``und`` with score 0, as do all texts if the model has no
        languages. A single-language model predicts that language with score 1.
        """
        lang_codes = np.array([*self.languages, UNDETERMINED], object)

        def predict_block(block: Block) -> list:
            margins, n_letters = self.margins(block)
            predicted, score = self.decode(margins)
            predicted[n_letters == 0], score[n_letters == 0] = -1, 0
            return [lang_codes[predicted], score, score < min_score]

        return map_texts(
            docs,
            predict_block,
            "lang_pred string, score double, ambiguous boolean",
            carry,
        )

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, per row, the language index with the lowest exponential loss and its score."""
        if len(self.languages) < 2:
            return np.zeros(len(margins), int), np.full(
                len(margins), float(len(self.languages))
            )
        losses = sum(
            np.exp(-sign * margins) @ (self.bit_weights * (self.codewords == sign)).T
            for sign in (1, -1)
        )
        best_loss, second_loss = np.sort(losses, axis=1)[:, :2].T
        return losses.argmin(axis=1), np.round(1 - best_loss / second_loss, 6)

    def margins(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-bit classifier margins and its letter count."""
        letters, offsets = self.spell(block)
        n_letters = sum_segments((letters > 0).astype(np.int32), offsets)
        log_odds = np.zeros((len(self.classifiers), len(block)))
        for features in _extract_features(letters):
            for total, weights in zip(log_odds, self.classifiers):
                total += sum_segments(weights.take(features), offsets)
        return (log_odds / (n_letters * len(_GRAM_SIZES) + _MIN_NGRAMS)).T, n_letters

    def spell(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return letter code points and text offsets, zero-padded so no n-gram spans two texts."""
        padding = " " * (max(_GRAM_SIZES) - 1)
        texts = [text + padding for text in block.strings()]
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        return self.letters.take(code_points, mode="clip"), lengths_to_offsets(
            [len(text) for text in texts]
        )


def fit_language_model(docs: DataFrame, docs_per_language: int = 5000) -> LanguageModel:
    """Train a model on the rows that have a ``lang`` and a non-empty ``text``.

    Languages with more than ``docs_per_language`` rows are deterministically downsampled to about
    that size. All languages are included; more than ``MAX_LANGUAGES`` labels raises ``ValueError``.
    """
    labelled = docs.filter(F.col("lang") != UNDETERMINED)
    doc_counts = sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it cannot name languages."
        )
    sample = materialize(
        _sample_per_language(labelled, dict(doc_counts), docs_per_language)
    )
    char_counts = dict(
        sorted(sample.groupBy("lang").agg(F.sum(F.length("text"))).collect())
    )
    codewords = build_codewords(len(char_counts))
    model = LanguageModel(
        tuple(char_counts), codewords, np.zeros((0, _N_FEATURES)), np.abs(codewords)
    )
    if len(char_counts) < 2:
        return model
    label = F.array_position(F.lit(list(char_counts)), F.col("lang")) - 1
    sample = sample.select("text", label.cast("int").alias("label"))
    model = replace(
        model,
        classifiers=_train_bit_classifiers(
            model, sample, np.array([*char_counts.values()])
        ),
    )
    return replace(model, bit_weights=_compute_bit_weights(model, sample))


def build_codewords(n_languages: int) -> np.ndarray:
    """Build well-separated codewords of up to about ``10 * log2(n_languages)`` bits.

    For a few languages, this is the exhaustive code of all binary splits. Otherwise it is the one
    with the largest minimum Hamming distance among several random balanced codes.
    """
    if n_languages < 2:
        return np.zeros((n_languages, 0))
    n_bits = math.ceil(10 * math.log2(n_languages))
    n_splits = 2 ** (n_languages - 1) - 1
    if n_splits <= n_bits:
        return (
            np.arange(1, n_splits + 1) >> np.arange(n_languages)[:, None] & 1
        ) * 2.0 - 1
    balanced_code = np.tile(np.arange(n_languages)[:, None] % 2 * 2.0 - 1, n_bits)
    candidates = (
        np.random.default_rng(seed).permuted(balanced_code, axis=0)
        for seed in range(50)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _sample_per_language(
    labelled: DataFrame, doc_counts: dict[str, int], docs_per_language: int
) -> DataFrame:
    map_args = [
        F.lit(item)
        for lang, n in doc_counts.items()
        for item in (lang, docs_per_language / n)
    ]
    fractions = F.create_map(*map_args).cast("map<string, double>")
    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / 2**53
    sample = labelled.filter(
        (uniform_hash < fractions[F.col("lang")]) & (F.col("text") != "")
    )
    return sample.select("lang", "text")


def _train_bit_classifiers(
    model: LanguageModel, sample: DataFrame, char_counts: np.ndarray
) -> np.ndarray:
    """Compute, per bit and feature, the log frequency ratio between the +1 and -1 classes."""

    def count_features(block: Block) -> list:
        letters, offsets = model.spell(block)
        labels = (
            block.rows["label"].to_numpy()[offsets_to_segment_ids(offsets)]
            << _FEATURE_BITS
        )
        value_counts = pc.value_counts(
            np.concatenate([labels + f for f in _extract_features(letters)])
        )
        keys, counts = (column.to_numpy() for column in value_counts.flatten())
        return [*np.divmod(keys, _N_FEATURES), counts]

    def class_frequency(in_class: np.ndarray) -> Column:
        # Weight languages equally within a class, regardless of how much text each has.
        weights = F.lit(
            (in_class / char_counts / in_class.sum() / len(_GRAM_SIZES)).tolist()
        )
        return F.sum(F.col("n") * weights[F.col("label")]) + _SMOOTHING

    counts = map_blocks(
        sample, count_features, "label int, feature int, n long", ["label"]
    )
    log_ratios = [
        F.log(class_frequency(bit > 0) / class_frequency(bit < 0))
        for bit in model.codewords.T
    ]
    table = (
        counts.filter(F.col("feature") > 0)
        .groupBy("feature")
        .agg(*log_ratios)
        .toArrow()
    )
    classifiers = np.zeros((len(log_ratios), _N_FEATURES), np.float32)
    classifiers[:, table["feature"].to_numpy()] = [
        c.to_numpy() for c in table.columns[1:]
    ]
    return classifiers


def _compute_bit_weights(model: LanguageModel, sample: DataFrame) -> np.ndarray:
    """Compute each classifier's accuracy on each language, normalized to sum to 1 per language."""
    n_bits = len(model.classifiers)

    def count_correct(block: Block) -> list:
        labels = block.rows["label"].to_numpy()
        text_idx, bit_idx = np.nonzero(
            model.margins(block)[0] * model.codewords[labels] > 0
        )
        return [*np.unique(labels[text_idx] * n_bits + bit_idx, return_counts=True)]

    counts = map_blocks(sample, count_correct, "cell long, n long", ["label"])
    cells, n_correct = counts.groupBy("cell").sum("n").toArrow().columns
    smoothed_counts = np.ones(model.codewords.shape)
    smoothed_counts.flat[cells.to_numpy()] += n_correct.to_numpy()
    return smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)


def _extract_features(letters: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, per n-gram size, the hashed n-gram ending at each position (0 if it has no letter)."""
    hashes = letters * _MULTIPLIER
    for size in range(2, max(_GRAM_SIZES) + 1):
        hashes[size - 1 :] ^= letters[: 1 - size]
        hashes *= _MULTIPLIER
        if size in _GRAM_SIZES:
            yield (hashes >> (32 - _FEATURE_BITS)).astype(np.intp)
