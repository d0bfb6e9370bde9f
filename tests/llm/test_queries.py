"""Tests for the built-in corpus queries on the sample corpus and on an empty corpus."""

from __future__ import annotations

import inspect
import re
import zlib
from hashlib import sha256
from html import unescape
from statistics import mean

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from gaugeworks import plain_sql
from gaugeworks.llm import queries
from gaugeworks.llm.vocabularies import BPE_FILE, get_tokenizer_path
from tests.llm.support import run_corpus_sql
from tests.llm.test_simhash import group_brute_force, reference_simhash
from tests.support.frames import assert_same_rows, records

QUERIES = [q for _, q in inspect.getmembers(queries) if inspect.getmodule(q) is queries]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(sample):
    return {
        row["doc_id"]: row
        for row in pq.read_table(sample / "documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "query", [q for q in QUERIES if plain_sql.has_statement(q.__name__)]
)
def test_query_matches_reference_sql(spark, sample, query):
    expected = run_corpus_sql(sample, plain_sql.build_statement(query.__name__))
    assert_same_rows(query(spark, str(sample)), expected)


def test_quality_filter_keeps_unseen_high_quality_documents_and_drops_most_low_quality(
    spark, sample, docs
):
    keep_by_id = {
        r["doc_id"]: r["keep"]
        for r in records(queries.document_quality(spark, str(sample)))
    }
    labels = pq.read_table(sample / "labels.parquet").to_pylist()
    assert keep_by_id.keys() == docs.keys()
    assert (
        mean(keep_by_id[r["doc_id"]] for r in labels if r["quality"] and r["toxic"])
        >= 0.97
    )
    assert mean(keep_by_id[r["doc_id"]] for r in labels if not r["quality"]) <= 0.4


def test_near_duplicates_match_brute_force(spark, sample, docs):
    fingerprints = {id: reference_simhash(doc["text"]) for id, doc in docs.items()}
    components = group_brute_force(set(fingerprints.values()), 4)
    min_doc_ids = {
        components[fingerprints[id]]: id for id in sorted(docs, reverse=True)
    }
    expected = [
        {
            "doc_id": id,
            "fingerprint": f"{bits % 2**64:016x}",
            "component_id": min_doc_ids[components[bits]],
        }
        for id, bits in fingerprints.items()
    ]
    assert_same_rows(queries.near_duplicates(spark, str(sample)), expected)


def test_detects_language_of_held_out_documents(spark, sample, docs):
    results = records(queries.document_languages(spark, str(sample)))
    held_out = {row["doc_id"]: row["lang_pred"] for row in results if row["held_out"]}
    assert held_out.keys() == {id for id in docs if zlib.crc32(b"%d" % id) % 4 == 2}
    assert mean(lang == docs[id]["lang"] for id, lang in held_out.items()) >= 0.97


def test_predicts_toxicity_of_held_out_documents(spark, data_root):
    labels = pq.read_table(data_root / "sf0.1/labels.parquet").to_pylist()
    results = records(queries.document_toxicity(spark, str(data_root / "sf0.1")))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in results
    )
    assert all(
        0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in results
    )
    predictions = {
        row["doc_id"]: row["predicted"] for row in results if row["held_out"]
    }
    held_out = [
        (r["toxic"], predictions[r["doc_id"]])
        for r in labels
        if r["doc_id"] in predictions
    ]
    assert mean(predicted for toxic, predicted in held_out if toxic) >= 0.9
    assert mean(predicted for toxic, predicted in held_out if not toxic) <= 0.04


def test_secret_findings_report_spans(spark, sample, docs):
    results = records(queries.secret_findings(spark, str(sample)))
    assert len(results) == len(docs) and all(
        any(r[column] for r in results) for column in ("n_hex", "n_assign")
    )
    for row in results:
        spans = [span for span in row["spans"].split(",") if span]
        hex_matches = re.finditer("[0-9a-f]{24,}", docs[row["doc_id"]]["text"])
        assert [s for s in spans if s[0] == "h"] == [
            f"hex:{m.start()}:{m.end()}" for m in hex_matches
        ]
        assert len(spans) == row["n_assign"] + row["n_access"] + row["n_hex"]
        assert row["base_sha256"] == digest(row["spans"])


def test_bpe_digests_match_tokenizers_library(spark, sample, docs):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(BPE_FILE)))
    encoded = {
        i: tokenizer.encode(d["text"], add_special_tokens=False).ids
        for i, d in docs.items()
    }
    expected = [
        {
            "doc_id": id,
            "n_tokens": len(token_ids),
            "ids_sha256": digest(" ".join(map(str, token_ids))),
            "decoded_sha256": digest(
                tokenizer.decode(token_ids, skip_special_tokens=False)
            ),
        }
        for id, token_ids in encoded.items()
    ]
    assert_same_rows(queries.bpe_round_trips(spark, str(sample)), expected)


def test_page_texts_match_article_content(spark, sample):
    expected = []
    for page in pq.read_table(sample / "pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page.pop("html"), re.DOTALL)[1]
        blocks = [
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append({**page, "text": text, "n_chars": len(text)})
    assert_same_rows(
        queries.page_texts(spark, str(sample)).drop("n_template_lines"), expected
    )


def test_every_document_gets_a_token_count(spark, sample, docs):
    results = records(queries.word_piece_counts(spark, str(sample)))
    assert len(results) == len(docs)
    for row in results:
        text = docs[row["doc_id"]]["text"]
        assert len(text.split()) <= row["n_words"] <= row["n_tokens"] <= len(text)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_corpus_returns_no_rows(spark, write_corpus, query):
    assert records(query(spark, write_corpus())) == []
