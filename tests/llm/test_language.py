"""Tests for language identification using synthetic languages."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from gaugeworks.llm.language import LanguageModel, build_codewords, fit_language_model
from tests.llm.support import documents, with_edge_case_rows
from tests.support.frames import records, tuples

ALPHABETS = ["abcdefghijklmnop"] * 5 + [
    "абвгдежзиклмноп",
    "あいうえおかきくけこさしすせそ",
]


def generate_language_text(language: int, seed: int, n_words: int = 40) -> str:
    syllable_rng = random.Random(language)
    text_rng = random.Random(f"{language} {seed}")
    syllables = [
        "".join(syllable_rng.choices(ALPHABETS[language], k=2)) for _ in range(30)
    ]
    return " ".join("".join(text_rng.choices(syllables, k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, generate_language_text(i % 7, i), f"l{i % 7}") for i in range(280)]
    rows += [(i, generate_language_text(0, i), "l0") for i in range(280, 900)]
    rows += [
        (900, generate_language_text(1, 0), None),
        (None, None, "l1"),
        (901, "", "silent"),
    ]
    return fit_language_model(
        documents(spark, rows, "lang string"), docs_per_language=60
    )


def test_identifies_unseen_texts_regardless_of_existing_label(spark, model):
    rows = [
        (i, generate_language_text(i % 7, 1000 + i, 15).upper(), "l3")
        for i in range(140)
    ]
    predictions = records(model.identify(documents(spark, rows, "lang string")))
    assert model.languages == tuple(f"l{i}" for i in range(7))
    assert all(row["lang_pred"] == f"l{row['doc_id'] % 7}" for row in predictions)
    assert not any(row["ambiguous"] for row in predictions)


def test_some_mixed_language_texts_are_ambiguous(spark, model):
    rows = [
        (
            n,
            f"{generate_language_text(1, 5000, n)} {generate_language_text(2, 5000, 400 - n)}",
        )
        for n in range(401)
    ]
    predictions = records(model.identify(documents(spark, rows)))
    ambiguous_ids = [row["doc_id"] for row in predictions if row["ambiguous"]]
    assert ambiguous_ids and 120 < min(ambiguous_ids) <= max(ambiguous_ids) < 280
    assert {row["lang_pred"] for row in predictions} == {"l1", "l2"}


def test_only_texts_without_letters_are_undetermined_regardless_of_row_order(
    spark, model
):
    rows = with_edge_case_rows(
        [generate_language_text(5, 0, 60_000), generate_language_text(6, 0)]
    )
    predictions = tuples(
        model.identify(documents(spark, rows), carry=["text", "score"])
    )
    assert predictions == tuples(
        model.identify(documents(spark, rows[::-1]), carry=["text"])
    )
    assert len(predictions) == len(rows)
    for text, language, score, ambiguous in predictions:
        assert (language == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= score <= 1 and (ambiguous or language != "und")


def grams_of(text: str) -> Counter:
    """Count hashed character n-grams of length two to four, encoding non-letters as 0."""
    codepoints = (
        [0] * 3 + [ord(c.lower()[0]) if c.isalpha() else 0 for c in text] + [0] * 3
    )
    counts = Counter()
    for end in range(3, len(codepoints)):
        hashed = 0
        for offset in range(4):
            hashed = (hashed ^ codepoints[end - offset]) * 0x9E3779B1 % 2**32
            counts[hashed >> 15] += offset > 0 and hashed >> 15 > 0
    return +counts


def test_training_and_decoding_match_reference_implementation(spark):
    examples = [
        (i % 4, generate_language_text(i % 4, i, 5 + i % 3)) for i in range(16)
    ] + [(0, generate_language_text(1, 0, 2))]
    rows = [(i, text, f"l{language}") for i, (language, text) in enumerate(examples)]
    model = fit_language_model(documents(spark, rows, "lang string"))
    code = model.codewords.tolist()
    languages = range(4)
    texts = [
        [text for label, text in examples if label == language]
        for language in languages
    ]
    counts = [sum(map(grams_of, language_texts), Counter()) for language_texts in texts]

    def frequency(gram: int, bit: int, sign: int) -> float:
        class_languages = [n for n in languages if code[n][bit] == sign]
        frequencies = (
            counts[n][gram] / sum(map(len, texts[n])) for n in class_languages
        )
        return sum(frequencies) / len(class_languages) / 3 + 0.1 / 2**17

    def margin(text: str, bit: int) -> float:
        ngrams = grams_of(text).items()
        total = sum(
            n * math.log(frequency(g, bit, 1) / frequency(g, bit, -1))
            for g, n in ngrams
        )
        return total / (3 * sum(map(str.isalpha, text)) + 10)

    def loss(text: str, n: int) -> float:
        weights = [
            1 + sum(margin(t, b) * s > 0 for t in texts[n])
            for b, s in enumerate(code[n])
        ]
        losses = (
            math.exp(-sign * margin(text, bit)) for bit, sign in enumerate(code[n])
        )
        return sum(
            weight * bit_loss for weight, bit_loss in zip(weights, losses)
        ) / sum(weights)

    unseen = [
        f"{generate_language_text(i % 4, 100 + i, 3)}, 7 {generate_language_text(i % 3, i, 1).upper()}"
        for i in range(8)
    ]
    predictions = tuples(model.identify(documents(spark, enumerate(unseen))))
    for (_, language, score, _), text in zip(predictions, unseen, strict=True):
        (min_loss, best), (second_loss, _), *_ = sorted(
            (loss(text, n), n) for n in languages
        )
        assert (language, score) == (
            f"l{best}",
            pytest.approx(1 - min_loss / second_loss, abs=1e-4),
        )


def test_handles_single_language_and_empty_training_sets(spark):
    docs = documents(spark, [(1, "hello", "en"), (2, "42", None)], "lang string")
    expected = [(1, "en", 1.0, False), (2, "und", 0.0, True)]
    assert tuples(fit_language_model(docs).identify(docs)) == expected
    assert (
        tuples(fit_language_model(docs.limit(0)).identify(docs), "lang_pred")
        == [("und",)] * 2
    )


@pytest.mark.parametrize("n_languages, n_wrong", [(2, 0), (4, 1), (6, 5), (40, 5)])
def test_decoding_corrects_bit_errors(n_languages, n_wrong):
    code = build_codewords(n_languages)
    assert (code.min(axis=0) < code.max(axis=0)).all()
    model = LanguageModel(
        tuple(map(str, range(n_languages))), code, np.zeros(0), np.abs(code)
    )
    margins = code * np.where(np.arange(code.shape[1]) < n_wrong, -1, 1)
    assert model.decode(margins)[0].tolist() == list(range(n_languages))


def test_decoding_downweights_unreliable_bits():
    code = np.array([[1.0, 1, 1], [-1, -1, -1]])
    margins = np.array([[1.0, -1, -1]])
    for weights, expected in (([1 / 3] * 3, 1), ([0.8, 0.1, 0.1], 0)):
        model = LanguageModel(("a", "b"), code, np.zeros(0), np.array([weights] * 2))
        assert model.decode(margins)[0].tolist() == [expected]
