"""Tests for secret scanning. All keys and passwords in this file are fake."""

from __future__ import annotations

import base64
import math
import random
import re
from hashlib import sha256

import pytest

from gaugeworks.llm.queries import secret_findings
from gaugeworks.llm.secret_scan import (
    SecretScanner,
    _encode_transitions,
    bootstrap_samples,
)
from tests.llm.support import documents, generate_prose, with_edge_case_rows
from tests.support.frames import make_dataframe, records, tuples

HEX = "0123456789abcdef01234567"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HIGH_ENTROPY_TOKEN = "q7Zr+Xk2Vw9LbT4/mJ8sYp3NcH6dGf1u"
IDENTIFIERS = """
    AbstractSingletonProxyFactoryBean get_user_account_by_email MAX_CONNECTION_POOL_SIZE
    /usr/local/lib/python3/site-packages internationalization application/x-www-form-urlencoded
    XMLHttpRequestEventTarget backup_2024_01_31_final 4111111111111111 ------------------------
    Donaudampfschifffahrtsgesellschaft navbar-toggler-icon-wrapper
""".split()


@pytest.fixture(scope="module")
def scanner(spark):
    corpus_df = documents(
        spark, with_edge_case_rows([generate_prose(seed, 100) for seed in range(500)])
    )
    return SecretScanner.fit(bootstrap_samples(corpus_df))


@pytest.mark.parametrize(
    "text, spans",
    [
        ("é🙂 PassWord\" :  'hunter2x", [("assign", 17, 25)]),
        ("apikey=short api_key=longer", [("assign", 21, 27)]),
        ("token=token : abcdefgh", []),
        ("to\N{KELVIN SIGN}en=abcdefgh token\t=abcdefgh", []),
        (f"secret={HEX}", [("assign", 7, 31), ("hex", 7, 31)]),
        (f"{HEX[1:]} x{HEX}", [("hex", 25, 49)]),
        (
            f"{FAKE_ACCESS_KEY[:-1]} passwd:{FAKE_ACCESS_KEY}",
            [("assign", 27, 47), ("access", 27, 47)],
        ),
    ],
)
def test_regex_patterns_match_expected_spans(scanner, text, spans):
    assert [span for span in scanner.find(text) if span[0] != "random"] == spans


def test_unseen_keys_look_random_and_unseen_identifiers_do_not(scanner):
    rng = random.Random(1)
    encoders = (
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    )
    keys = [
        encode(rng.randbytes(15)).decode() for encode in encoders for _ in range(200)
    ]
    assert sum(map(scanner.looks_random, keys)) >= 0.95 * len(keys)
    names = [
        generate_prose(i, 3).title().replace(" ", sep)
        for i in range(900, 999)
        for sep in "_-"
    ]
    assert [name for name in (*names, *IDENTIFIERS) if scanner.looks_random(name)] == []


def test_model_reports_only_secrets_missed_by_regex(scanner):
    assert scanner.find(f"key {HIGH_ENTROPY_TOKEN} token={HIGH_ENTROPY_TOKEN}") == [
        ("random", 4, 36),
        ("assign", 43, 75),
    ]


def test_detects_key_at_end_of_path(scanner):
    path = "services/notifications/incoming/messages/channel/general/"
    assert scanner.looks_random(path + HIGH_ENTROPY_TOKEN) and not scanner.looks_random(
        path * 2
    )


def test_training_labels_determine_which_tokens_are_flagged(spark):
    rows = [("ab" * 200, True), ("cd" * 200, False), (None, True), ("cd" * 999, None)]
    samples_df = make_dataframe(spark, "sample string, is_secret boolean", rows)
    text = f"{'ab' * 8} {'cd' * 8} {HEX}"
    assert SecretScanner.fit(samples_df).find(text) == [
        ("random", 0, 16),
        ("hex", 34, 58),
    ]
    assert SecretScanner.fit(samples_df.filter("is_secret")).find(text) == [
        ("hex", 34, 58)
    ]


def test_log_ratios_match_brute_force_transition_counts(spark):
    samples = {True: ["a7Z7", "7a7aZ", "Z"], False: ["abab", "baba_b", "aab", "aab"]}
    rows = [
        (sample, is_secret)
        for is_secret, class_samples in samples.items()
        for sample in class_samples
    ]
    scanner = SecretScanner.fit(
        make_dataframe(spark, "sample string, is_secret boolean", rows)
    )

    def estimate_probability(gram: str, is_secret: bool) -> float:
        if not gram:
            return 1 / 67
        observed = [
            f"  {s}"[: i + 3][-len(gram) :]
            for s in samples[is_secret]
            for i in range(len(s))
        ]
        context_count = sum(other[:-1] == gram[:-1] for other in observed)
        return (
            observed.count(gram) + 20 * estimate_probability(gram[1:], is_secret)
        ) / (context_count + 20)

    for token in ("a7Z7ab", "b_baQ/"):
        grams = [f"  {token}"[i : i + 3] for i in range(len(token))]
        expected = [
            math.log(
                estimate_probability(gram, True) / estimate_probability(gram, False)
            )
            for gram in grams
        ]
        assert scanner.log_ratios[_encode_transitions(token.encode())] == pytest.approx(
            expected, abs=1e-5
        )


def test_query_reports_regex_spans_and_model_detected_key(spark, write_corpus):
    def find_regex_spans(text: str) -> list[tuple]:
        keywords = "password|passwd|secret|token|api_key|apikey"
        assignments = re.finditer(
            f"(?:{keywords})['\"]? *[:=] *['\"]?([a-z0-9+/_.=-]+)", text.lower()
        )
        matches_by_kind = (
            assignments,
            re.finditer("(AKIA[A-Z0-9]+)", text),
            re.finditer("([0-9a-f]+)", text),
        )
        candidates = [
            (kind, m) for kind, matches in enumerate(matches_by_kind) for m in matches
        ]
        return sorted(
            (m.start(), k, m.end())
            for k, m in candidates
            if len(m[1]) >= (6, 20, 24)[k]
        )

    rng = random.Random(3)
    kinds = ("assign", "access", "hex")
    parts = [
        HEX,
        HEX[:12],
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:12],
        "Token=",
        "API_key",
        "passwd' :",
        *' ="é🙂\n',
    ]
    texts = [
        generate_prose(i, 60) + "".join(rng.choices(parts, k=12)) for i in range(300)
    ]
    texts.append(f"the key is {HIGH_ENTROPY_TOKEN}")
    corpus_dir = write_corpus(
        documents=[(id, text, None, None, 0) for id, text in enumerate(texts)]
    )
    results = tuples(secret_findings(spark, corpus_dir))
    for (_, *counts, digest, spans), text in zip(results, texts, strict=True):
        expected_spans = [
            f"{kinds[kind]}:{start}:{end}"
            for start, kind, end in find_regex_spans(text)
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans) for kind in kinds
        ]
        assert digest == sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span.startswith(kinds)
        ] == expected_spans
    assert results[-1][-1] == "random:11:43"


def test_query_assignment_span_starts_at_keyword(spark, write_corpus):
    texts = [f"é🙂 my_Secret = '{HEX}'", "password = short"]
    corpus_dir = write_corpus(
        documents=[(id, text, None, None, 0) for id, text in enumerate(texts)]
    )
    spans = "assign:6:40,hex:16:40"
    assert tuples(secret_findings(spark, corpus_dir)) == [
        (0, 1, 0, 1, sha256(spans.encode()).hexdigest(), spans),
        (1, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]


def test_scans_full_text_and_redacts_only_secrets(spark, scanner):
    long_text = generate_prose(1, 100_000)
    text_with_secrets = f'{long_text} token = "{HEX}Z" and {HIGH_ENTROPY_TOKEN}'
    rows = with_edge_case_rows(["plain", text_with_secrets, "words"])
    results = records(scanner.scan(documents(spark, rows), carry=["text", "spans"]))
    assert len(results) == len(rows)
    for row in results:
        kinds = ["assign", "hex", "random"] if row["text"] == text_with_secrets else []
        assert [span["kind"] for span in row["spans"]] == kinds
    redacted = f'{long_text} token = "[SECRET]" and [SECRET]'
    expected = [
        (id, redacted if text == text_with_secrets else text or "") for id, text in rows
    ]
    expected = tuples(documents(spark, expected), "doc_id", "text")
    assert tuples(scanner.redact(documents(spark, rows))) == expected
