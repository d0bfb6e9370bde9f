"""Tests for Order MinHash against a reference implementation, and its sensitivity to edits."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gaugeworks.llm.fingerprints import (
    CHARACTER_PATTERN,
    OrderMinHash,
    as_hex,
    likeness,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    generate_prose,
    with_edge_case_rows,
)
from tests.support.frames import make_dataframe, records, tuples


def chained_hash(*values: tuple[int, int]) -> int:
    """Compute Spark's ``xxhash64`` of integers given as ``(value, width in bytes)`` pairs."""
    seed = 42
    for value, width in values:
        seed = xxh64_intdigest(value.to_bytes(width, "little"), seed)
    return seed


def select_kmers(tokens: list[str], hasher: OrderMinHash) -> list[list[int]]:
    hashes = [(xxh64_intdigest(token.encode(), 42), 8) for token in tokens]
    kmers = [
        chained_hash(*hashes[i : i + hasher.k]) for i in range(max(len(hashes), 1))
    ]
    occurrences, ranks = Counter(), []
    for kmer in kmers:
        occurrences[kmer] += 1
        ranks.append(chained_hash((kmer >> 32, 8), (occurrences[kmer], 4)) >> 32)
    selections = []
    for offset in range(0, 2**32, 2**32 // hasher.n_tuples):
        order = sorted(range(len(kmers)), key=lambda i: (ranks[i] - offset) % 2**32)
        positions = sorted((order * hasher.tuple_size)[: hasher.tuple_size])
        selections.append([(kmers[i] + 2**63) % 2**64 - 2**63 for i in positions])
    return selections


@pytest.mark.parametrize(
    "hasher, split",
    [(OrderMinHash(), str.split), (OrderMinHash(4, 3, 16, CHARACTER_PATTERN), list)],
)
def test_signatures_hash_lowest_ranked_kmers_in_text_order(spark, hasher, split):
    texts = [
        "",
        "a",
        "a b",
        "la " * 50,
        generate_prose(1, 256),
        generate_prose(2, 300, vocabulary=4),
        "é 🙂\nß",
    ]
    rows = [(text, select_kmers(split(text), hasher)) for text in texts]
    signatures = hasher.sign(
        make_dataframe(spark, "text string, selected array<array<long>>", rows)
    )
    expected = F.transform("selected", lambda kmers: F.hash(kmers)).alias("expected")
    for row in records(signatures.select("signature", expected)):
        assert row["signature"] == row["expected"]


def reference_similarity(text_a: str, text_b: str) -> float:
    pairs = zip(
        *(select_kmers(text.split(), OrderMinHash()) for text in (text_a, text_b))
    )
    return sum(left == right for left, right in pairs) / OrderMinHash().n_tuples


def test_similarity_is_fraction_of_matching_selections(spark):
    rows = [
        (
            generate_prose(1, 80),
            f"{generate_prose(1, n_shared)} {generate_prose(2, 80 - n_shared)}",
        )
        for n_shared in range(0, 81, 10)
    ]
    hasher = OrderMinHash()
    pairs = make_dataframe(spark, "a string, b string", rows)
    signatures = hasher.sign(hasher.sign(pairs, "a", "ours"), "b", "theirs")
    actual = tuples(signatures.select("a", "b", likeness("ours", "theirs")))
    assert actual == sorted((*pair, reference_similarity(*pair)) for pair in rows)


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    words = generate_prose(1, 600).split()
    other_words = generate_prose(2, 600).split()
    paragraphs = [words[i : i + 100] for i in range(0, 600, 100)]
    variants = {
        "same": words,
        "late edit": words[:570] + other_words[:30],
        "large edit": words[:400] + other_words[:200],
        "reordered": sum(reversed(paragraphs), []),
        "doubled": words + words,
        "other": other_words,
    }
    rows = [
        (name, " ".join(words), " ".join(variant)) for name, variant in variants.items()
    ]
    hasher = OrderMinHash(n_tuples=128)
    pairs = make_dataframe(spark, "name string, a string, b string", rows)
    signatures = hasher.sign(hasher.sign(pairs, "a", "a"), "b", "b")
    scores = dict(tuples(signatures.select("name", likeness("a", "b"))))
    assert (
        1
        == scores["same"]
        > scores["late edit"]
        > scores["large edit"]
        > scores["other"]
        == 0
    )
    assert scores["reordered"] < 0.3 and scores["doubled"] < 0.4


def test_edge_case_rows_preserve_columns_and_identical_texts_share_signatures(spark):
    rows = with_edge_case_rows([generate_prose(1, 50), generate_prose(2, 100_000)])
    signatures = OrderMinHash().sign(documents(spark, rows))
    assert signatures.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    actual = tuples(signatures.select("text", as_hex("signature")))
    assert len(actual) == len(rows) and len(set(actual)) == len(
        {text for _, text in rows}
    )
    digests = dict(actual)
    assert (
        digests[None] == digests[""] and len(set(digests.values())) == len(digests) - 2
    )
    assert {len(bytes.fromhex(digest)) for digest in digests.values()} == {4 * 64}
    assert OrderMinHash().sign(documents(spark, [])).count() == 0


def test_signature_plan_has_no_python_udf_or_shuffle(spark, capsys):
    OrderMinHash().sign(
        spark.range(9).select(F.col("id").cast("string").alias("text"))
    ).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))
