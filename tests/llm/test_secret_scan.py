"""Tests for secret scanning against reference regexes. All credentials are dummy test values."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from casetally.llm import queries, secret_scan
from casetally.llm.batches import flatten_bytes
from casetally.llm.trigram_index import (
    FULL_SCAN,
    TrigramIndexer,
    candidates,
    build_trigram_query,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, sha256

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
ATOMS = ["ab", "Bab", "é", "[ab]", "[^a]", ".", r"\b"]
TEXTS = [
    *EDGE_CASE_TEXTS,
    '😀 PassWord\' : "made-up-value" é APIKEY=12345678 api_key=1234567',
    "token=token: 12345678 then secret=secret=secret",
    "toKen=12345678 AKIA" + "X" * 11 + " AKIA" + "X" * 12,
    f"token = '{'ab' * 20}' {'c' * 31} {'d' * 32}",
    "pass",
    "word=12345678",
    "x " * 300_000 + "passwd:00000000",
]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_candidates(pattern, texts):
    query = build_trigram_query(pattern)
    postings = TrigramIndexer([query]).postings(*flatten_bytes(pa.array(texts)))
    return candidates(query, postings, len(texts)).tolist()


def combined(parts):
    templates = st.sampled_from(
        ["{}{}", "(?:{}|{})", "(?:{})?{}", "({})+{}", "(?:{}){{2}}{}", "(?i:{}){}"]
    )
    return st.builds(str.format, templates, parts, parts)


@settings(max_examples=300, deadline=None)
@given(
    st.recursive(st.sampled_from(ATOMS), combined, max_leaves=5),
    st.lists(st.text("abBé ", max_size=9), min_size=8, max_size=20),
)
def test_trigram_index_has_no_false_negatives(regex, texts):
    pattern = re.compile(regex, re.ASCII)
    matching = {i for i, text in enumerate(texts) if pattern.search(text)}
    assert matching <= set(find_candidates(pattern, texts))


def test_only_rules_without_required_trigrams_use_full_scan():
    patterns = {
        rule.kind: re.compile(rule.pattern, re.ASCII) for rule in secret_scan.RULES
    }
    assert [
        kind for kind, p in patterns.items() if build_trigram_query(p) == FULL_SCAN
    ] == ["hex"]
    assert find_candidates(
        patterns["assign"], ["no", "my TOKEN", "tok", "en", "api key", "apikey"]
    ) == [1, 5]


def test_spans_match_reference_scan(frame):
    rows = collect_by_id(
        secret_scan.find_secrets(frame(TEXTS, "spans"), keep=["doc_id", "spans"])
    )
    for i, text in enumerate(TEXTS):
        assert rows[i].spans == reference_spans(text)


def test_detects_known_credential_formats(frame):
    samples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nAAAA\n-----END RSA PRIVATE KEY-----",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "0" * 12,
        "stripe": "sk_live_" + "X" * 24,
        "google": "AIza" + "X" * 35,
        "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
        "bearer": "Authorization: Bearer " + "X" * 20,
        "url_login": "https://someone:madeup@",
    }
    rows = collect_by_id(
        secret_scan.find_secrets(frame([f"é {text} x" for text in samples.values()]))
    )
    for i, (kind, text) in enumerate(samples.items()):
        assert list(map(tuple, rows[i].spans)) == [(kind, 2, 2 + len(text))]


def test_fully_redacts_punctuated_passwords_and_named_keys(frame):
    redactions = {
        'password = "n0t@real!pass" x': "[SECRET] x",
        "passwd='notarealone!2345' x": "[SECRET] x",
        'SECRET_KEY = "made#up(key)" x': "[SECRET] x",
        "aws_secret_access_key = " + "X0" * 20 + " x": "aws_secret_[SECRET] x",
        "X-API-Key: " + "X0" * 8: "X-[SECRET]",
        "AccountKey=" + "X0" * 20 + "==;Port=1": "[SECRET];Port=1",
    }
    rows = collect_by_id(secret_scan.redact_secrets(frame(list(redactions))))
    assert [rows[i].text for i in range(len(redactions))] == list(redactions.values())


def test_ignores_placeholders_and_code(frame):
    texts = [
        'password = "${DB_PASSWORD}"',
        "token: '<your-token-here>'",
        'secret = "{{vault.secret}}"',
        'passwd = "%(passwd)s" password = "[REDACTED]"',
        'the secret: "never, ever give up!"',
        "private_key = rsa.generate_private_key()",
        "access_key=" * 100_000,
    ]
    assert not any(
        row.spans for row in secret_scan.find_secrets(frame(texts)).collect()
    )


def test_redaction_removes_all_secrets_and_preserves_other_content(frame):
    docs = frame(TEXTS, "spans", "a.b")
    redacted = secret_scan.redact_secrets(docs.union(docs))
    assert redacted.columns == docs.columns and redacted.count() == 2 * len(TEXTS)
    for i, row in collect_by_id(redacted).items():
        assert not reference_spans(row.text) and (row.text == TEXTS[i]) != bool(
            reference_spans(TEXTS[i])
        )
    assert collect_by_id(redacted)[9].text == f"[SECRET]' {'c' * 31} [SECRET]"
    assert secret_scan.redact_secrets(frame([])).count() == 0


def test_secret_spans_on_sample_corpus(spark, sample_dir, sample_docs):
    rows = collect_by_id(queries.secret_spans(spark, sample_dir))
    assert any(row.spans for row in rows.values())
    for doc_id, doc in sample_docs.items():
        spans = reference_spans(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        ]
        assert tuple(rows[doc_id]) == (doc_id, *counts, sha256(serialized), serialized)


def test_handles_duplicate_rows_and_empty_input(frame):
    rows = secret_scan.find_secrets(
        frame(["token=made-up-value"] * 2, ids=[1, 1])
    ).collect()
    assert rows == [(1, [("assign", 0, 19)])] * 2
    assert secret_scan.find_secrets(frame([])).count() == 0
