"""Test the Jaccard similarity join and near-duplicate clusters against an all-pairs comparison."""

import random
from itertools import combinations

import pytest

from casetally.llm import jaccard, queries
from casetally.llm.shingles import (
    _find_hot_shingles,
    _fingerprint_and_sample,
    shingle_corpus,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, split_words


def shingles(text, width=5):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(shingle_sets, percent=75):
    for (a, x), (b, y) in combinations(sorted(shingle_sets.items()), 2):
        if (overlap := len(x & y)) and 100 * overlap >= percent * (
            len(x) + len(y) - overlap
        ):
            yield a, b, overlap / len(x | y)


def expected_clusters(shingle_sets, percent=75):
    clusters = {i: {i} for i in shingle_sets}
    for a, b, _ in brute_force_similar_pairs(shingle_sets, percent):
        if clusters[a] is not clusters[b]:
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return {i: (i, len(shingle_sets[i]), min(clusters[i])) for i in shingle_sets}


def generate_near_duplicates(n, seed):
    """Generate texts mostly by small edits to earlier ones, so many pairs lie near any threshold."""
    rng, texts = random.Random(seed), []
    for _ in range(n):
        new_words = [f"w{rng.randrange(25)}" for _ in range(rng.randrange(1, 50))]
        words = rng.choice(texts).split() if texts and rng.random() < 0.9 else new_words
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(3)] = new_words[: rng.randrange(4)]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(
    "percent, width, broadcast_rows", [(75, 5, 1_000_000), (60, 2, -1)]
)
def test_clusters_match_brute_force(
    frame, monkeypatch, as_if_large, percent, width, broadcast_rows
):
    monkeypatch.setattr(jaccard, "_TILE_ROWS", 4)
    monkeypatch.setattr("casetally.llm.shingles._SAMPLED_ONE_IN", 2)
    monkeypatch.setattr(jaccard, "BROADCAST_ROWS", broadcast_rows)
    long_text = " ".join(map(str, range(60_000)))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "école",
        "École",
        "a b c d e f g",
        "a b c d e f g h",
    ]
    texts += [
        long_text,
        long_text[:-20_000],
        *generate_near_duplicates(400, seed=percent),
    ]
    actual = jaccard.near_duplicate_classes(frame(texts, "id", "size"), percent, width)
    shingle_sets = {i: shingles(text, width) for i, text in enumerate(texts)}
    assert {
        i: tuple(row) for i, row in collect_by_id(actual).items()
    } == expected_clusters(shingle_sets, percent)


def test_finds_all_similar_pairs_of_distinct_texts(frame, monkeypatch):
    monkeypatch.setattr(jaccard, "_TILE_ROWS", 5)
    texts = [*EDGE_CASE_TEXTS, *generate_near_duplicates(400, seed=1)]
    shingle_sets = {i: shingles(text, 3) for i, text in enumerate(texts)}
    canonical_ids = {
        i: next(j for j in shingle_sets if shingle_sets[j] == s) if s else i
        for i, s in shingle_sets.items()
    }
    membership, pairs = jaccard.find_similar_pairs(frame(texts), percent=70, width=3)
    assert dict(membership.collect()) == canonical_ids
    assert sorted(pairs.collect()) == list(
        brute_force_similar_pairs(
            {i: shingle_sets[i] for i in canonical_ids.values()}, 70
        )
    )


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    frame, monkeypatch
):
    compared_pairs = []
    original_compare = jaccard._compared

    def record_comparisons(pairs, *args):
        compared_pairs.extend(frozenset(pair) for pair in pairs.collect())
        return original_compare(pairs, *args)

    monkeypatch.setattr(jaccard, "_compared", record_comparisons)
    words = [f"w{i}" for i in range(150)]
    texts = [
        " ".join([*words[: i % 150], f"edit{i}", *words[i % 150 + 1 :]])
        for i in range(1_500)
    ]
    clusters = jaccard.near_duplicate_classes(frame(texts))
    assert {row.component_id for row in clusters.collect()} == {0}
    assert len(set(compared_pairs)) == len(compared_pairs) < 2 * len(texts)


def test_detects_hot_shingle_occurring_in_one_in_600_documents(spark):
    texts = spark.range(0, 2_400_000, 1, 16).selectExpr(
        "id", "IF(id % 600 = 0, 'all rights reserved by us ', '') || id AS text"
    )
    hot_shingles = _find_hot_shingles(_fingerprint_and_sample(texts, 5), least=1_000)
    assert hot_shingles.frequencies.tolist() == [pytest.approx(4_000, rel=0.6)]


def test_deduplicates_shingle_sets_across_partitions_regardless_of_fan_out(
    frame, monkeypatch
):
    docs = frame(generate_near_duplicates(150, seed=3) * 3).repartition(5, "doc_id")

    def collect_shingle_sets():
        corpus = shingle_corpus(docs, "doc_id", "text", 3, 60)
        return sorted(corpus.sets.drop("typicality").collect())

    baseline = collect_shingle_sets()
    monkeypatch.setattr("casetally.llm.postings._FAN_OUT", 2)
    assert collect_shingle_sets() == baseline
    assert len({(row.size, row.fingerprint) for row in baseline}) == len(baseline) > 100


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(frame):
    texts = ["a b", "a b", "A B", "c", "c", "d", None, ""]
    docs = frame(texts, "row", "id", ids=[2, 2, 3, None, None, 2, 7, 8])
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(2, "a b"), (None, "c"), (2, "d"), (7, None), (8, "")]
    assert sorted((row[:2] for row in deduplicated.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_input(frame):
    assert jaccard.near_duplicate_classes(frame([])).count() == 0


def test_near_duplicates_query_matches_brute_force(spark, sample_dir, sample_docs):
    shingle_sets = {
        doc_id: set(map(hash, shingles(doc["text"])))
        for doc_id, doc in sample_docs.items()
    }
    actual = collect_by_id(queries.near_duplicates(spark, sample_dir))
    assert {i: tuple(row) for i, row in actual.items()} == expected_clusters(
        shingle_sets
    )
