"""Tests for the corpus pipeline on documents with injected defects. The credential is fake."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gaugeworks.lineage import materialize, get_checkpoint_dir
from gaugeworks.llm.corpus import DOCUMENT_COLUMNS, read_table
from gaugeworks.llm.language import fit_language_model
from tests.llm.support import CONFLICTING_COLUMNS, generate_prose
from tests.llm.test_language import generate_language_text
from tests.support.frames import records, tuples


def test_each_stage_takes_effect_and_clean_documents_pass_unchanged(
    spark, write_corpus, tmp_path
):
    benchmark_text = generate_prose(90, 15)
    clean = {
        i: generate_prose(i, 1500) if i % 2 else generate_language_text(5, i)
        for i in range(20)
    }
    clean[19] = generate_prose(19, 150_000)
    dirty = {
        20: None,
        21: "12 345 !!!",
        22: clean[1],
        23: f"{clean[3].upper()} more",
        24: f"{generate_prose(91, 50)} {benchmark_text}",
        25: f"{generate_prose(92, 50)} password: not-a-real-one",
    }
    texts = clean | dirty
    rows = [
        (i, text, "aa" if i % 2 or i > 19 else "bb", None, 0)
        for i, text in texts.items()
    ]
    rows += [rows[0], (None, generate_language_text(5, 99), None, "web", None)]
    folder = write_corpus(documents=rows, benchmark=[(1, benchmark_text), (2, None)])

    docs, expected_ids = read_table(spark, folder, "documents"), {*clean, *dirty, None}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, [{20, 21}, {22, 23}, {24}, set()]
    ):
        with_conflicting_cols = docs.withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, F.lit(0))
        )
        docs = materialize(stage(spark, with_conflicting_cols, folder))
        expected_ids -= dropped_ids
        assert tuple(docs.columns) == DOCUMENT_COLUMNS
        assert {row["doc_id"] for row in records(docs)} == expected_ids
    docs_by_id = {row["doc_id"]: row for row in records(docs)}
    assert all(docs_by_id[id]["text"] == text for id, text in clean.items())
    assert all(row["n_chars"] == len(row["text"]) for row in docs_by_id.values())
    assert (
        docs_by_id[25]["text"].endswith("password: [SECRET]")
        and docs_by_id[None]["lang"] == "bb"
    )

    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    paths_before = set(checkpoint_dir.iterdir())
    encoded = records(corpus_pipeline.run(spark, folder, str(tmp_path / "tokens")))
    assert set(checkpoint_dir.iterdir()) <= paths_before
    assert (
        len(encoded) == len(expected_ids)
        and {row["doc_id"] for row in encoded} == expected_ids
    )
    assert all(row["n_tokens"] == len(row["ids"]) > 0 for row in encoded)
    assert [row["doc_id"] for row in encoded if "secret</w>" in row["decoded"]] == [25]


def test_language_filter_retains_unlabelled_corpus(spark, write_corpus):
    texts = [generate_prose(1, 30), generate_language_text(5, 1), None, "12 345"]
    folder = write_corpus(
        documents=[(id, text, None, None, 0) for id, text in enumerate(texts)]
    )
    docs = read_table(spark, folder, "documents")
    with pytest.warns(UserWarning, match="No document has a lang"):
        filtered = corpus_pipeline.keep_identified_languages(spark, docs, folder)
    assert tuples(filtered, "doc_id", "lang") == [(0, None), (1, None)]

    model = fit_language_model(
        filtered.withColumn("lang", F.col("doc_id").cast("string"))
    )
    filtered = corpus_pipeline.keep_identified_languages(spark, docs, folder, model)
    assert tuples(filtered, "doc_id", "lang") == [(0, "0"), (1, "1")]


@pytest.mark.filterwarnings("ignore:No document has a lang")
def test_empty_corpus_returns_no_rows(spark, write_corpus):
    assert records(corpus_pipeline.run(spark, write_corpus())) == []
