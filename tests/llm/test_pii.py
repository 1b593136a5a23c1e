"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest

from casetally.llm import boosting, pii, queries
from casetally.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, get_executed_plan, sha256


def digits(value):
    return [int(c) for c in value if c.isdigit()]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(value)))
    )
    return 16 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return pii.train(generate_synthetic_examples(spark))


def test_base_spans_match_reference_regexes(frame, detector):
    rng = random.Random(0)
    fragments = [
        *"a_@..  -+(\n😀1",
        "b.c",
        "a@b.c",
        "1.2.",
        "0255",
        "256",
        "4111 1111 1111 1111",
        "+49 30",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=25)) for _ in range(1_500)),
    ]
    rows = collect_by_id(
        pii.find_personal_data(frame(texts, "spans", "_text"), detector)
    )
    for i, text in enumerate(texts):
        assert [span[:3] for span in rows[i].spans if span.base] == reference_spans(
            text
        ), text


def test_model_redacts_additional_formats_and_preserves_non_pii_numbers(
    frame, detector
):
    expected = {
        "Please write to jane.doe [at] example [dot] org today": "Please write to [EMAIL] today",
        "Our office is at (212) 555-0142.": "Our office is at [PHONE].",
        "Call 2125550142 after six": "Call [PHONE] after six",
        "It came from 2001:db8:85a3::8a2e:370:7334 again": "It came from [IP] again",
        "Amex 3782 822463 10005 was used": "Amex [CARD] was used",
        "x +1 (269) 555-0196 4111111111111111 y": "x [PHONE] [CARD] y",
        "﻿😀 a@example.com﻿ é 192.0.2.1": "﻿😀 [EMAIL]﻿ é [IP]",
    }
    non_pii_texts = [
        "Your order 2125550142 has shipped",
        "Between 1914-1918 and on 2024-03-15 at 12:30:45",
        "ISBN 9780306406157, 1 250 000 people, std::vector",
        "Look at this.It is version 2.0.",
    ]
    texts = [*expected, *non_pii_texts, *EDGE_CASE_TEXTS]
    docs = frame(texts, "row", "spans")
    redacted = pii.redact_personal_data(docs, detector)
    assert redacted.columns == docs.columns
    rows = collect_by_id(redacted)
    assert [rows[i].text for i in range(len(texts))] == [
        expected.get(t, t) for t in texts
    ]


def test_held_out_precision_and_recall(spark, detector):
    held_out = (
        generate_synthetic_examples(spark, 11_000)
        .offset(8_000)
        .withColumnRenamed("spans", "truth")
    )
    rows = pii.find_personal_data(held_out, detector, keep=["truth"]).collect()
    is_correct = [
        span[:3] in row.truth for row in rows for span in row.spans if not span.base
    ]
    is_detected = [
        true_span in [span[:3] for span in row.spans]
        for row in rows
        for true_span in row.truth
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) and sum(is_detected) >= 0.95 * len(
        is_detected
    )


def test_pathological_inputs_do_not_hang_or_overflow_stack(frame, detector):
    texts = [
        "a" * 500_000 + " @.x",
        "1" * 500_000,
        "1 " * 100_000,
        "a@" + "b." * 200_000,
    ]
    texts += ["é a@b.c " * 30_000] * 2
    result = pii.find_personal_data(frame(texts, ids=[0, 1, 2, 3, 4, 4]), detector)
    counts = sorted(result.selectExpr("doc_id", "size(spans)").collect())
    assert counts == [(0, 0), (1, 0), (2, 0), (3, 1), (4, 30_000), (4, 30_000)]
    assert pii.find_personal_data(frame([]), detector).count() == 0


def test_personal_data_spans_query_matches_reference(spark, sample_dir, sample_docs):
    result = queries.personal_data_spans(spark, sample_dir)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(result))
    rows = collect_by_id(result)
    for doc_id, doc in sample_docs.items():
        spans = reference_spans(doc["text"])
        entries = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert rows[doc_id][1:6] == (*counts, sha256(",".join(entries)))
        assert set(entries) <= set(rows[doc_id].spans.split(","))
        assert re.search(r"@|\d{3}|\d\.\d+\.\d", doc["text"]) or not rows[doc_id].spans


def test_redaction_resolves_text_column_case_insensitively(frame, detector):
    docs = frame(["mail a@b.example"]).withColumnRenamed("text", "Text")
    assert pii.redact_personal_data(docs, detector).first().Text == "mail [EMAIL]"


def test_sql_margins_match_fitted_trees(spark):
    features = np.random.default_rng(0).integers(-3, 9, size=(400, 4))
    trees = boosting.fit_boosted_trees(
        features, features[:, 0] * features[:, 1] > features[:, 2], 8, 4
    )
    df = spark.createDataFrame(list(zip(features.tolist())), "features array<int>")
    actual = df.selectExpr(boosting.margin_sql(trees, "features")).collect()
    assert np.ravel(actual) == pytest.approx(
        boosting.predict_margins(trees, features), abs=1e-5
    )
