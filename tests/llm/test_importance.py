"""Test importance resampling against a reference that enumerates n-grams and sorts all scores."""

import math
import random
import zlib
from collections import Counter

import pytest

from casetally.errors import InputError
from casetally.llm import importance, queries
from casetally.llm.selection import rank_top_n
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    extract_plain_words,
    get_executed_plan,
    sha256,
)
from tests.support.compare import assert_same_rows, read_stored_rows


def buckets_of(text):
    words = extract_plain_words(text)
    ngrams = (words[i : i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return [zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def brute_force_importance(docs, targets, percent=5, min_words=20):
    features = [buckets_of(text) for _, text in docs]
    raw_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(bucket for text in targets for bucket in buckets_of(text))
    n_raw = raw_counts.total() + 10_000.0
    n_target = target_counts.total() + 10_000.0
    ratios = {
        b: (target_counts[b] + 1) * n_raw / ((raw_counts[b] + 1) * n_target)
        for b in raw_counts
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    rows, candidates = [], []
    for (doc_id, text), buckets in zip(docs, features):
        id_hash = int(sha256(f"42:{'' if doc_id is None else doc_id}")[:8], 16)
        weight = sum(map(log_ratios.get, buckets))
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        rows.append([doc_id, len(buckets), weight, score, None])
        candidates += rows[-1:] * (len(extract_plain_words(text)) >= min_words)
    candidates.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], 1):
        row[-1] = rank
    return rows


def test_importance_ranks_query_matches_brute_force(spark, sample_dir, sample_docs):
    docs = [(doc_id, doc["text"]) for doc_id, doc in sample_docs.items()]
    targets = [row["text"] for row in read_stored_rows(sample_dir, "benchmark")]
    assert_same_rows(
        queries.importance_ranks(spark, sample_dir),
        brute_force_importance(docs, targets),
    )


def test_edge_cases_match_brute_force(frame):
    long_texts = [
        " ".join(f"w{n % 997}" for n in range(150_000)),
        f"a {'é' * 1_500_000} b c",
    ]
    texts = [*EDGE_CASE_TEXTS, *long_texts, *["A b, c_d!"] * 9, "b c", "b c"]
    ids = [*range(-4, 4), *[77] * 9, None, None]
    docs = frame(texts, "WEIGHT", "rank", "id", "a.b", ids=ids)
    targets = ["a b c d", None]
    weighted = importance.compute_importance_weights(
        docs, importance.fit(docs, frame(targets)), keep=docs.columns
    )
    sampled = importance.sample_by_weight(weighted, percent=40, min_words=2)
    assert "Exchange" not in get_executed_plan(weighted)
    assert sampled.columns[:4] == ["doc_id", "text", "id", "a.b"]
    expected = brute_force_importance(list(zip(ids, texts)), targets, 40, 2)
    assert 0 < sum(row[0] == 77 and row[-1] is not None for row in expected) < 9
    assert_same_rows(
        sampled.select("doc_id", "n_features", "weight", "score", "rank"), expected
    )


@pytest.mark.parametrize("count", [0, 1, 137, 299, 400])
def test_top_n_cutoff_is_exact_for_ties_and_boundary_values(spark, as_if_large, count):
    rng = random.Random(count)
    scores = rng.choices([-(2**63), -5, 0, 0, 0, 1, 10**12, 2**63 - 1], k=300)
    rows = list(zip(scores, rng.sample(range(-1_000, 1_000), 300)))
    df = spark.sql(f"VALUES {', '.join(f'({a}L, {b}L)' for a, b in rows)}").toDF(
        "score", "id"
    )
    expected = [
        (*row, n if n <= count else None) for n, row in enumerate(sorted(rows), 1)
    ]
    assert_same_rows(rank_top_n(df, ["score", "id"], count), expected)


def test_resample_returns_full_documents_similar_to_target(frame):
    texts = [
        ("quantum field theory " if n % 10 == 0 else "buy shoes now ") * 8
        for n in range(100)
    ]
    docs = frame(texts, "row", "RANK")
    sample = importance.resample(
        docs, frame(["quantum field theory " * 500]), percent=10
    )
    assert sample.columns == ["doc_id", "text", "row", "rank"]
    assert_same_rows(
        sample.select("text", "rank"), [(texts[0], n) for n in range(1, 11)]
    )


def test_accepts_empty_input_and_rejects_non_integer_keys(frame):
    assert importance.resample(frame([]), frame([])).count() == 0
    with pytest.raises(InputError, match="must hold integers"):
        importance.sample_by_weight(frame(["a"]), key="text")
