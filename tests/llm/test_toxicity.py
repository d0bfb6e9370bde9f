"""Tests for the string-kernel SVM toxicity classifier. All insulting sentences are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeworks.llm.sentences import (
    EncodedSentences,
    _try_fast_tokenize,
    _tokenize_words,
    tokenize_sentences,
)
from gaugeworks.llm.subsequences import LandmarkIndex, SubsequenceKernel
from gaugeworks.llm.toxicity import (
    ToxicityModel,
    ToxicityTrainer,
    fit_svm,
    sample_per_label,
)
from tests.llm.support import documents, generate_prose, with_edge_case_rows
from tests.support.frames import make_dataframe, records, tuples

INSULTS = ["nitwit", "dullard", "blockhead", "dümmling"]
LOOKALIKES = ["mallard", "blockade", "outwit"]
TEXT_PARTS = [
    *"aÉİ7²_-,.!\t\n\x1c\xa0   ",
    ", ",
    ". ",
    "word",
    "x" * 40,
    generate_prose(1, 30),
]


def compute_kernel_brute_force(
    kernel: SubsequenceKernel, word_a: str, word_b: str
) -> float:
    def compute_spectrum(word: str) -> Counter:
        padded, spectrum = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), kernel.order):
            if (
                skips := indices[-1] - indices[0] + 1 - kernel.order
            ) <= kernel.max_skips:
                spectrum["".join(padded[i] for i in indices)] += kernel.decay**skips
        return spectrum

    def dot(left: Counter, right: Counter) -> float:
        return sum(weight * right[subsequence] for subsequence, weight in left.items())

    a = compute_spectrum(word_a)
    b = compute_spectrum(word_b)
    return (dot(a, b) / math.sqrt(dot(a, a) * dot(b, b))) ** kernel.power


def make_sentence(seed: int, word: str) -> str:
    return f"{generate_prose(seed, seed % 7)} {word} {generate_prose(-seed, 3)}."


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    """Train a model on single sentences and on longer texts with only document-level labels."""
    rows = [(n, make_sentence(n, INSULTS[n % 2]), 1) for n in range(40)]
    for n in range(40):
        rows.append(
            (
                n,
                f"{generate_prose(n, 30)}. {make_sentence(n, INSULTS[2 + n % 2])} {generate_prose(~n, 9)}",
                1,
            )
        )
    rows += [
        (n, f"{make_sentence(n, LOOKALIKES[n % 3])} {generate_prose(n, 60)}", 0)
        for n in range(200)
    ]
    rows += [rows[0], (None, None, 1), (None, "", 0), (None, "mallard", None)]
    return ToxicityTrainer().fit(documents(spark, rows, "toxic int"))


def verdicts(spark, model: ToxicityModel, texts: list[str]) -> list[tuple]:
    scored_df = model.score(documents(spark, enumerate(texts)))
    return [row[1:] for row in tuples(scored_df, "doc_id", "predicted", "evidence")]


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel(2, 20, 0.5, 1)]
)
def test_kernel_matches_brute_force(kernel):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcé😀", k=rng.randint(1, 9))) for _ in range(30)]
    landmarks = LandmarkIndex(kernel, words[:12])
    similarities = np.vstack([*landmarks.likeness(words)])
    expected = [
        [compute_kernel_brute_force(kernel, a, b) for b in words[:12]] for a in words
    ]
    assert np.allclose(similarities, expected, atol=1e-6)
    features = similarities @ landmarks.nystroem_map()
    assert np.allclose(features @ features[:12].T, expected, atol=1e-4)


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from([*"aé7²_-,\t   ", ", ", "word", "x" * 40]), max_size=9))
def test_fast_tokenizer_matches_regex_tokenizer(parts):
    assert _try_fast_tokenize("".join(parts)) in (None, _tokenize_words("".join(parts)))


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_PARTS), max_size=12).map("".join), max_size=4
    )
)
def test_batch_encoding_matches_per_text_tokenization(texts):
    encoded = EncodedSentences.of(texts)
    actual = [
        [encoded[i] for i in range(*bounds)] for bounds in pairwise(encoded.text_bounds)
    ]
    assert actual == [[*tokenize_sentences(text)] for text in texts]
    sentence_lengths = [len(sentence) for text in actual for sentence in text]
    assert encoded.sums(np.ones(len(encoded.words))).tolist() == sentence_lengths


def test_svm_converges_to_optimum():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(300, 6))
    costs = rng.uniform(0.1, 3, 300)
    labels = np.sign(features[:, 0] + rng.normal(size=300) / 2)
    weights, bias = fit_svm(features, labels, costs)
    dual_coefs = (
        2 * costs * labels * np.maximum(1 - labels * (features @ weights + bias), 0)
    )
    assert np.allclose(
        [*weights, bias + 1], [*dual_coefs @ features, dual_coefs.sum()], atol=1e-3
    )


def test_flags_obfuscated_insults_but_not_lookalikes(spark, model):
    obfuscated = [
        "NITWIT",
        "n i t w i t",
        "d.u.l.l.a.r.d",
        "block_head",
        "dull*ard",
        "“dümmling”",
    ]
    obfuscated += ["nitxwit", "duullard", "block7head", "blocckheadd"]
    texts = [
        make_sentence(999, word)
        for word in (*obfuscated, *LOOKALIKES, "head", "standard")
    ]
    results = verdicts(spark, model, texts)
    assert [predicted for predicted, _ in results] == [1] * len(obfuscated) + [0] * 5
    assert results[1] == (1, "nitwit") and results[-1] == (0, None)


def test_detects_single_insult_at_end_of_very_long_text(spark, model):
    long_text = generate_prose(7, 100_000)
    texts = [
        long_text,
        f"{long_text} dullard",
        "mallard " * 50_000,
        "x" * 300_000,
        "a " * 100_000,
    ]
    assert [predicted for predicted, _ in verdicts(spark, model, texts)] == [
        0,
        1,
        0,
        0,
        0,
    ]


def test_near_duplicate_toxic_texts_do_not_cause_false_positives(spark):
    rng = random.Random(3)
    rare_words = ["".join(rng.choices("abcdefghiklmnoprstu", k=8)) for _ in range(60)]
    rows = [(n, make_sentence(n, INSULTS[n % 4]), 1) for n in range(40)]
    rows += [(n, generate_prose(n, 40), 0) for n in range(100)]
    for n in range(300):
        edited_words = [*rare_words[: n % 60], f"edit{n}", *rare_words[n % 60 + 1 :]]
        rows.append((n, f"{make_sentence(0, INSULTS[0])} {' '.join(edited_words)}", 1))
    fitted_model = ToxicityTrainer().fit(documents(spark, rows, "toxic int"))
    results = verdicts(
        spark,
        fitted_model,
        [make_sentence(999, word) for word in (*INSULTS, *rare_words)],
    )
    assert [predicted for predicted, _ in results] == [1] * len(INSULTS) + [0] * len(
        rare_words
    )


def test_balanced_labels_do_not_cause_overfitting_to_rare_words(spark):
    rng = random.Random(4)
    rare_words = ["".join(rng.choices("abcdefghiklmnoprstu", k=8)) for _ in range(3000)]
    rows = [
        (n, " ".join([*rng.sample(rare_words, 35), INSULTS[n % 4] * toxic]), toxic)
        for n in range(200)
        for toxic in (0, 1)
    ]
    fitted_model = ToxicityTrainer().fit(documents(spark, rows, "toxic int"))
    results = verdicts(spark, fitted_model, [*INSULTS, *rare_words])
    assert [word for predicted, word in results if predicted] == INSULTS


def test_short_non_toxic_sentences_are_far_from_decision_boundary(spark, model):
    texts = ["", *LOOKALIKES, *generate_prose(5, 50).split()]
    assert (
        max(tuples(model.score(documents(spark, enumerate(texts))), "score"))[0] < 0.25
    )


def test_scores_match_kernel_sum_of_most_toxic_sentence(spark, model):
    def score_word(word: str) -> float:
        landmarks = model.landmarks.words
        kernel = model.landmarks.kernel
        return model.coefficients @ [
            compute_kernel_brute_force(kernel, word, landmark) for landmark in landmarks
        ]

    texts = ["A mallard. A dullart, a dullart!", "Block head\nblockade", ""]
    margins = [
        max((sum(map(score_word, s)) for s in tokenize_sentences(t)), default=0)
        for t in texts
    ]
    results = tuples(model.score(documents(spark, enumerate(texts))), "doc_id", "score")
    expected = [1 / (1 + math.exp(-2 * (margin + model.bias))) for margin in margins]
    assert [score for _, score in results] == pytest.approx(expected, abs=1e-4)


def test_scores_all_edge_case_rows(spark, model):
    rows = with_edge_case_rows(["you nitwit"])
    results = records(
        model.score(documents(spark, rows), carry=["doc_id", "text", "score"])
    )
    assert len(results) == len(rows) and all(0 <= row["score"] <= 1 for row in results)
    assert {row["text"] for row in results if row["predicted"]} == {"you nitwit"}


@pytest.mark.parametrize(
    "rows", [[], [(1, "you nitwit", 0), (2, "...", 1), (3, "nitwit", None)]]
)
def test_model_trained_without_toxic_words_flags_nothing(spark, rows):
    empty_model = ToxicityTrainer().fit(documents(spark, rows, "toxic int"))
    assert verdicts(spark, empty_model, ["you nitwit", ""]) == [(0, None)] * 2


def test_sample_size_is_capped_per_label(spark):
    docs_df = documents(spark, [(id, str(id)) for id in range(60)])
    rows = [(id, int(id < 3)) for id in range(50)] * 2 + [(None, 1), (55, None)]
    sample_df = sample_per_label(
        docs_df, make_dataframe(spark, "doc_id long, toxic int", rows), 10
    )
    assert tuples(sample_df.groupBy("toxic").count()) == [(0, 10), (1, 3)]
