"""Tests for the Kneser-Ney model against a reference implementation, and for the quality filter."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from gaugeworks.llm.kneser_ney import FALLBACK_DISCOUNTS, KneserNey, discounts
from gaugeworks.llm.quality import classify_quality, filter_trusted_documents
from tests.llm.support import documents, generate_prose, with_edge_case_rows
from tests.support.frames import assert_same_rows, make_dataframe, records, tuples

NGRAM_ORDER = 5
TRUSTED_TEXTS = [generate_prose(seed, 150) for seed in range(20)] + [
    "Año 1999:\nüber café"
]


class ReferenceLanguageModel:
    def __init__(self, texts: list[str]) -> None:
        counts = Counter(gram for text in texts for gram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in range(NGRAM_ORDER, 0, -1):
            n = Counter(counts.values())
            self.discounts[order] = (0, *discounts([n[1], n[2], n[3], n[4]]))
            for gram, count in counts.items():
                self.followers[gram[:-1]][gram[-1]] = count
            counts = Counter(gram[1:] for gram in counts)

    @staticmethod
    def grams(text: str) -> list[bytes]:
        normalized = re.sub(rb"\s", b" ", re.sub(rb"\d", b"0", text.encode()))
        padded = b"\xfe" * (NGRAM_ORDER - 1) + normalized + b"\xff"
        return [padded[i : i + NGRAM_ORDER] for i in range(len(normalized) + 1)]

    def probability(self, gram: bytes) -> float:
        if not gram:
            return 1 / 256
        lower_order_prob = self.probability(gram[1:])
        next_counts = self.followers.get(gram[:-1])
        if not next_counts:
            return lower_order_prob
        discount = self.discounts[len(gram)]
        count = next_counts.get(gram[-1], 0)
        backoff_mass = sum(discount[min(c, 3)] for c in next_counts.values())
        return (
            count - discount[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_counts.values())

    def perplexity(self, text: str | None) -> float | None:
        if not text:
            return None
        gram_counts = Counter(self.grams(text))
        log_likelihood = sum(
            n * math.log(self.probability(gram)) for gram, n in gram_counts.items()
        )
        return round(math.exp(-log_likelihood / gram_counts.total()), 6)


@pytest.fixture(scope="module")
def model(spark):
    return KneserNey.fit(
        documents(spark, enumerate([*TRUSTED_TEXTS, None, ""])), NGRAM_ORDER
    )


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert discounts([5, 0, 1, 1]) == discounts([100, 1, 90, 1]) == FALLBACK_DISCOUNTS


@pytest.mark.parametrize(
    "hot_share", [2.0, 2e-4, 1e-7], ids=["all joined", "mixed", "all hot"]
)
def test_perplexities_match_reference_model(spark, model, hot_share):
    rows = with_edge_case_rows(
        [TRUSTED_TEXTS[0], generate_prose(98, 100), generate_prose(99, 90_000)]
    )
    reference = ReferenceLanguageModel(TRUSTED_TEXTS)
    assert reference.discounts[NGRAM_ORDER][1:] != FALLBACK_DISCOUNTS
    expected = [
        {"doc_id": id, "perplexity": reference.perplexity(text)} for id, text in rows
    ]
    assert_same_rows(
        model.perplexities(documents(spark, rows), hot_share=hot_share), expected
    )


def test_probabilities_sum_to_one_for_seen_and_unseen_contexts(spark, model):
    contexts = [
        int.from_bytes(b"\1" + c)
        for c in (TRUSTED_TEXTS[0][:4].encode(), b"##ba", b"####")
    ]
    grams_df = make_dataframe(
        spark, "gram long", [(c << 8 | byte,) for c in contexts for byte in range(256)]
    )
    totals = Counter()
    for gram, log_p in tuples(model.log_probabilities(grams_df)):
        totals[gram >> 8] += math.exp(log_p)
    assert list(totals.values()) == pytest.approx([1, 1, 1])


def test_threshold_is_computed_per_language(spark, model):
    rows = [(i, generate_prose(100 + i, 80), "known") for i in range(8)]
    rows += [(8, "BUY!! NOW!! " * 20, "known"), (9, "#$% &*| " * 20, "known")]
    rows += [(10, None, "known"), (11, "", "blank")]
    rows += [(12 + i, "другой язык", "tied") for i in range(5)] + [(None, "qqq", None)]
    results = records(
        classify_quality(documents(spark, rows, "lang string"), model, 0.8)
    )
    assert {row["doc_id"] for row in results if not row["keep"]} == {8, 9, 10, 11}
    thresholds = {row["lang"]: row["threshold"] for row in results}
    assert len(results) == len(rows) and thresholds["blank"] is None
    assert thresholds["known"] < 10 < thresholds["tied"]


def test_only_high_quality_non_toxic_documents_are_trusted(spark):
    labels = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, 1),
        (2, 0, 0),
        (3, None, 0),
        (4, 1, None),
        (None, 1, 0),
    ]
    labels = make_dataframe(spark, "doc_id long, quality int, toxic int", labels)
    docs_df = documents(spark, [(id, "text") for id in (*range(6), None)])
    assert tuples(filter_trusted_documents(docs_df, labels), "doc_id") == [(0,), (4,)]


def test_empty_training_set_gives_uniform_byte_distribution(spark):
    empty_model = KneserNey.fit(documents(spark, []))
    assert tuples(empty_model.perplexities(documents(spark, [(1, "abc")]))) == [
        (1, 256.0)
    ]
