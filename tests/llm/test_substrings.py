"""Tests for seed-and-extend substring deduplication against brute-force window comparison."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from gaugeworks.lineage import materialize
from gaugeworks.llm.substrings import SubstringDeduplicator
from gaugeworks.operators import joins
from tests.llm.support import documents, generate_prose, with_edge_case_rows
from tests.support.frames import assert_same_rows, make_dataframe, settings, tuples


def deduplicate_brute_force(rows: list[tuple], window_size: int) -> list[dict]:
    tokenized = [(id, tuple((text or "").encode().split())) for id, text in rows]
    min_id_by_window = {}
    for id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window_size + 1):
            min_id_by_window.setdefault(words[start : start + window_size], id)
    expected = []
    for id, words in tokenized:
        removed = set()
        for start in range(len(words) - window_size + 1):
            if (
                id is not None
                and min_id_by_window[words[start : start + window_size]] < id
            ):
                removed.update(range(start, start + window_size))
        runs = [
            [*run]
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        expected.append(
            {
                "doc_id": id,
                "n_words": len(words),
                "n_removed": len(removed),
                "spans": [{"start": run[0], "stop": run[-1] + 1} for run in runs],
                "text": b" ".join(
                    w for i, w in enumerate(words) if i not in removed
                ).decode(),
            }
        )
    return expected


def generate_overlapping_texts(seed: int) -> list[str]:
    """Generate overlapping excerpts of shared sources, plus two-word-vocabulary texts that match by chance."""
    rng = random.Random(seed)
    sources = [generate_prose(i, 400).split() for i in range(4)]

    def sample_excerpt() -> str:
        start = rng.randrange(400)
        excerpt = rng.choice(sources)[
            start : start + rng.choice([5, 12, 13, 14, 30, 300])
        ]
        return rng.choice([" ", "\n", " \t"]).join(
            [*excerpt, generate_prose(start, rng.randint(0, 3))]
        )

    texts = [
        " ".join(sample_excerpt() for _ in range(rng.randint(1, 4))) for _ in range(120)
    ]
    texts += [generate_prose(i, rng.randint(10, 60), vocabulary=2) for i in range(80)]
    texts += (
        [texts[0]] * 60 + ["la " * n for n in (12, 13, 40)] + ["ta ti tu " * 30] * 2
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "min_words, anchor_words, group_rows",
    [(13, 6, 1000), (13, 6, 5), (13, 1, 20), (4, 4, 1000)],
)
def test_deduplication_matches_brute_force(spark, min_words, anchor_words, group_rows):
    rows = with_edge_case_rows(generate_overlapping_texts(group_rows))
    deduplicator = SubstringDeduplicator(min_words, anchor_words, group_rows)
    result_df = deduplicator.remove_repeats(documents(spark, rows))
    assert_same_rows(result_df, deduplicate_brute_force(rows, min_words))


def test_deduplicates_very_long_texts_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    long_text = generate_prose(1, 90_000)
    rows = [
        (2**40, f"new {long_text} end"),
        (-7, long_text),
        (3, "om " * 50_000),
        (4, "om " * 50_000),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = SubstringDeduplicator().remove_repeats(documents(spark, rows))
        assert_same_rows(result_df, deduplicate_brute_force(rows, 13))


def test_deduplication_with_unique_ids_matches_brute_force(spark):
    rows = list(
        enumerate(
            [
                *generate_overlapping_texts(7),
                *(f"{generate_prose(i % 3, 25)} " * 4 for i in range(9)),
            ]
        )
    )
    result_df = SubstringDeduplicator().remove_repeats(documents(spark, rows))
    assert_same_rows(result_df, deduplicate_brute_force(rows, 13))


@pytest.fixture
def seeds(monkeypatch) -> list:
    """Capture the seed DataFrames passed to the extension step."""
    captured = []
    original_with_passages = SubstringDeduplicator._with_passages

    def capture_seeds(deduplicator, texts, seeds, key):
        captured.append(materialize(seeds))
        return original_with_passages(deduplicator, texts, captured[-1], key)

    monkeypatch.setattr(SubstringDeduplicator, "_with_passages", capture_seeds)
    return captured


def test_large_repetitive_texts_produce_few_seeds(spark, seeds):
    text_expr = "if(id % 2 = 0, repeat('0 ', 1000000), repeat('a short line\\n', 150000)) AS text"
    result_df = SubstringDeduplicator().remove_repeats(
        spark.range(8).selectExpr("id doc_id", text_expr)
    )
    assert tuples(result_df, "doc_id", "n_removed") == list(
        enumerate([0, 0, *[10**6, 450_000] * 3])
    )
    assert seeds[0].count() < 100


def test_duplicate_rows_add_no_seeds_and_seed_sources_are_not_skewed(spark, seeds):
    rows = [(id, generate_prose(1, 100)) for id in range(30)]
    for copies in (1, 200):
        result_df = SubstringDeduplicator().remove_repeats(
            documents(spark, rows * copies)
        )
        assert tuples(result_df.groupBy("n_removed").count()) == [
            (0, copies),
            (100, 29 * copies),
        ]
    assert seeds[0].count() == seeds[1].count()
    assert max(n for _, n in tuples(seeds[0].groupBy("source_doc_id").count())) < 100


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    rows = [(id, f"beginning{middle}endings! " * 20) for id, middle in enumerate("abb")]
    result_df = SubstringDeduplicator().remove_repeats(documents(spark, rows))
    assert tuples(result_df, "doc_id", "n_removed") == [(0, 0), (1, 0), (2, 20)]


@pytest.mark.parametrize("id_type", ["long", "int"])
def test_texts_are_shuffled_once(spark, capsys, id_type):
    docs_df = materialize(
        make_dataframe(
            spark, f"doc_id {id_type}, text string", enumerate(["la " * 20] * 2)
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = SubstringDeduplicator().remove_repeats(docs_df)
        assert sorted(result_df.toArrow()["n_removed"].to_pylist()) == [0, 20]
        result_df.explain()
    assert capsys.readouterr().out.count("ReusedExchange") == 2
