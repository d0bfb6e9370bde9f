"""Tests for benchmark decontamination against a brute-force n-gram search."""

from __future__ import annotations

import random
import re

import pytest

from gaugeworks.llm import decontamination
from gaugeworks.llm.decontamination import measure_contamination, drop_contaminated
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_edge_case_rows,
)
from tests.support.frames import assert_same_rows, make_dataframe, tuples

ITEMS_SCHEMA = "item_id long, text string"


def words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def decontaminate_brute_force(
    rows: list[tuple], items: list[tuple], ngram_size: int
) -> list[dict]:
    ngram_index = {}
    for id, text in items:
        tokens = words(text)
        for start in range(max(len(tokens) - ngram_size + 1, min(len(tokens), 1))):
            ngram_index.setdefault(tokens[start : start + ngram_size], set()).add(id)
    expected = []
    for id, text in rows:
        tokens, hits, item_ids = words(text), set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(tokens) - length + 1):
                if ids := ngram_index.get(tokens[start : start + length]):
                    hits.update(range(start, start + length))
                    item_ids |= ids - {None}
        row = {
            "doc_id": id,
            "n_words": len(tokens),
            "n_hit": len(hits),
            "item_ids": sorted(item_ids),
        }
        expected.append(row)
    return expected


@pytest.mark.parametrize("size, bitmap_bits", [(10, 1 << 26), (10, 64), (3, 1 << 26)])
def test_hits_match_brute_force_even_with_saturated_bitmap(
    spark, monkeypatch, size, bitmap_bits
):
    monkeypatch.setattr(decontamination, "_BITMAP_BITS", bitmap_bits)
    rng = random.Random(size)
    items = [generate_prose(i, rng.randint(5, 16), vocabulary=2) for i in range(25)] + [
        generate_prose(30, 40)
    ]
    texts = [
        generate_prose(100 + i, rng.randint(0, 40), vocabulary=2 + i % 2)
        for i in range(150)
    ]
    reformatted_item = items[-1].upper().replace(" ", ",\n")
    texts += [
        f"{generate_prose(31, 80_000)} {reformatted_item}",
        " ".join(items[-1].split()[3:12]),
    ]
    rows = with_edge_case_rows(texts)
    items = [
        *enumerate([*items, *EDGE_CASE_TEXTS[:8]]),
        (0, items[0]),
        (99, items[1]),
        (None, "la la"),
    ]
    actual = measure_contamination(
        documents(spark, rows), make_dataframe(spark, ITEMS_SCHEMA, items), size
    )
    assert_same_rows(
        actual.drop("text_hash"), decontaminate_brute_force(rows, items, size)
    )


def test_only_contaminated_rows_are_dropped(spark):
    item = generate_prose(1, 12)
    docs = documents(
        spark, [(1, f"so {item}"), (1, "clean"), (None, item), (2, None), (2, None)]
    )
    clean_docs = drop_contaminated(
        docs, make_dataframe(spark, ITEMS_SCHEMA, [(7, item)])
    )
    assert clean_docs.columns == docs.columns
    assert tuples(clean_docs, "doc_id", "text") == [(1, "clean"), (2, None), (2, None)]
    assert drop_contaminated(docs, make_dataframe(spark, ITEMS_SCHEMA, [])).count() == 5
