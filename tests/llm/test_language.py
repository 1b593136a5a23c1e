"""Test the CRF against brute-force enumeration, and language identification on held-out data."""

from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from casetally.llm import crf, language, queries
from casetally.llm.word_features import split_words
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    return language.train(docs.filter("doc_id > 200"))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(9, 3))
    transitions = rng.normal(size=(3, 3))
    offsets = np.array([0, 1, 1, 6, 9])
    posteriors = np.zeros((9, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in [(0, 1), (1, 6), (6, 9)]:
        positions = np.arange(start, end)
        paths = np.array(list(product(range(3), repeat=end - start)))
        weights = np.exp(
            scores[positions, paths].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        for path, p in zip(paths, weights / weights.sum()):
            posteriors[positions, path] += p
            np.add.at(transition_counts, (path[:-1], path[1:]), p)
    actual = crf.forward_backward(
        scores, np.arange(9), offsets, transitions, count_moves=True
    )
    assert np.allclose(actual[0], posteriors) and np.allclose(
        actual[1], transition_counts
    )


def test_model_favours_same_language_transitions(model):
    assert model.languages == ["de", "en", "es", "fr"]
    assert model.transitions.argmax(axis=1).tolist() == [0, 1, 2, 3]


def test_detects_language_switch_offset(frame, model):
    english = "the and with that from this was " * 4
    german = "und nicht für sich einen auf " * 2
    (row,) = language.identify_languages(
        frame(["😀 " + english + german]), model
    ).collect()
    assert (row.lang_pred, row.score) == ("en", pytest.approx(100 / 146, abs=0.03))
    boundary = 2 + len(english)
    end = 1 + len(english + german)
    assert list(map(tuple, row.segments)) == [
        ("en", 2, boundary - 1),
        ("de", boundary, end),
    ]


def test_spelling_features_are_character_ngrams_and_affixes():
    words = ["a", "an", "été", "banana", "ananas", "日本語のテキスト"]
    features, offsets = split_words([" ".join(words)]).spelling_features(2**31)
    ngram_features = set()
    for word, start, end in zip(words, offsets, offsets[1:]):
        padded = f" {word} "
        spans = [
            (a, b) for a in range(len(padded)) for b in range(a + 1, len(padded) + 1)
        ]
        ngrams = [
            padded[a:b] for a, b in spans if b - a <= (5 if " " in padded[a:b] else 3)
        ]
        ngram_features |= set(zip(ngrams, features[start:end], strict=True))
    assert (
        len(ngram_features)
        == len(dict(ngram_features))
        == len({feature for _, feature in ngram_features})
    )


def test_prediction_weights_posteriors_by_word_length(frame, model, sample_docs):
    texts = [
        f"{sample_docs[n]['text']} {sample_docs[n + 1]['text']}" for n in range(20)
    ]
    rows = collect_by_id(language.identify_languages(frame(texts), model))
    for doc_id, text in enumerate(texts):
        words = split_words([text])
        scores = np.average(
            model.word_posteriors(words), axis=0, weights=words.ends - words.starts
        )
        expected = model.languages[scores.argmax()], pytest.approx(
            scores.max(), abs=1e-3
        )
        assert rows[doc_id][1:3] == expected


def test_unsegmented_script_is_not_underweighted_and_ties_break_alphabetically(frame):
    chinese = "我们的世界是和平的" * 22
    english = "the cat sat on the mat with us"
    model = crf.fit(
        [chinese[:n] for n in range(5, 45)] + [english] * 40, ["zh"] * 40 + ["en"] * 40
    )
    docs = frame([f"{chinese} {english}"])
    assert language.identify_languages(docs, model).first().lang_pred == "zh"
    weight_fields = ("spelling_weights", "lexicon_weights", "transitions")
    zeroed_model = replace(
        model, **{name: 0 * getattr(model, name) for name in weight_fields}
    )
    assert language.identify_languages(docs, zeroed_model).first()[1:3] == ("en", 0.5)


def test_handles_edge_cases_and_long_texts(frame, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 ½ 😀️",
        "x" * 200_000,
        "the " * 20_000 + "und nicht " * 20_000,
    ]
    docs = frame(texts, "score")
    rows = language.identify_languages(
        docs.union(docs), model, keep=["doc_id", "score"]
    ).collect()
    assert len(rows) == 2 * len(texts) and all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id for row in rows if row[1:] == ("und", 0, [])} == {0, 1, 2, 6}
    assert {row.lang_pred for row in rows if row.doc_id == 8} == {"de"}
    assert language.identify_languages(frame([]), model).count() == 0


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], "und"),
        ([("abc", None), (None, "xx"), ("1", "xx")], "und"),
        ([("a" + " " * 900, "xx")], "xx"),
        ([("aaa bbb", "xx")] * 900 + [("zzz yyy", "rare")], "rare"),
    ],
)
def test_trains_on_minimal_data(spark, frame, rows, expected):
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    assert (
        language.identify_languages(frame(["zzz"]), model).first().lang_pred == expected
    )


def test_held_out_accuracy(spark, sample_dir, sample_docs):
    rows = queries.document_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == sample_docs[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert len(rows) == len(sample_docs) and 0.15 < len(is_correct) / len(rows) < 0.25
    assert np.mean(is_correct) >= 0.97
