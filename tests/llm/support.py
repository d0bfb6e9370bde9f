"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.frames import make_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  WORDS",
    "12 345 !!! ...",
    "İSTANBUL STRAẞE ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} ǅ ﬁ K\N{KELVIN SIGN}",
    "a\N{NO-BREAK SPACE}b\x85c\x1cd\N{EM SPACE}e\N{ZERO WIDTH SPACE}f\N{BYTE ORDER MARK}",
    "日本語のテキスト 🙂👩\N{ZERO WIDTH JOINER}👧 𝔘nicode \x00nul \x7f",
    "it's <|endoftext|>They'LL<|startoftext|><|ENDOFTEXT|> </w> a</w>",
    "x" * 3000,
    "la " * 3000,
]
# Column names that the operators use for intermediate values and output.
CONFLICTING_COLUMNS = """
    ambiguous count fingerprint group_key host ids label matches n_words perplexity row row_id score
    signature spans step text_hash words _circle _kmers
""".split()


def generate_prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate pronounceable words sampled uniformly from a vocabulary of the given size."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu va we xi yo zu an el is or um".split()
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "".join(syllables[n // 20**i % 20] for i in range(3)) for n in word_ids
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, ``schema`` columns and all conflicting columns."""
    docs = make_dataframe(
        spark, ", ".join(filter(None, ["doc_id long, text string", schema])), rows
    )
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def with_edge_case_rows(texts: Sequence[str | None]) -> list[tuple]:
    """Enumerate texts and append edge cases, a duplicate row, a duplicate id and two null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, texts[-1]), (None, texts[0]), (None, None)]


def find_connected_components(nodes: Iterable, edges: Iterable[Sequence]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node: object) -> object:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}


def run_corpus_sql(folder: Path, sql: str) -> list[dict]:
    """Run DuckDB SQL against the tables in a corpus directory."""
    with duckdb.connect() as conn:
        for path in folder.glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
