"""The signature filter keeps all similar pairs and prunes most others. Logins are synthetic."""

import random
from string import ascii_lowercase

import pytest

from casetally.functions.similarity import similarity
from casetally.operators.gram_signatures import GramIndex
from casetally.operators.similarity_join import best_matches
from tests.support.compare import assert_same_rows, make_df, collect_rows


@pytest.fixture
def rng():
    return random.Random(8)


@pytest.fixture
def sides(spark):
    def build_join_inputs(texts, entries):
        inputs = {"text": texts, "entry": entries}.items()
        return [
            make_df(spark, f"key {side}", [(0, value) for value in set(values)])
            for side, values in inputs
        ]

    return build_join_inputs


def add_typos(rng, word, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(word) + 1)
        word = word[:pos] + rng.choice(["", "q", "👍"]) + word[pos + rng.randrange(2) :]
    return word


def count_candidate_pairs(index, threshold, grams_per_signature):
    return (
        index.meetings(threshold, grams_per_signature)
        .select("_text", "_entry")
        .distinct()
        .count()
    )


@pytest.mark.parametrize(
    ("threshold", "together"),
    [(0.8, 2), (0.8, 3), (0.8, 4), (2 / 3, 3), (0.6, 2), (1.0, 3)],
)
def test_candidates_include_all_similar_pairs_of_any_length(
    rng, sides, threshold, together
):
    alphabets = [ascii_lowercase, "ab é", "a"]
    entries = [
        "".join(rng.choices(chars, k=n))
        for chars in alphabets
        for n in [*range(31), 47, 48, 97]
    ]
    texts = [
        add_typos(rng, word, rng.randint(0, 1 + len(word) // 2)) for word in entries * 2
    ]
    similar_pairs = {
        (a, b) for a in texts for b in entries if similarity(a, b) >= threshold
    }
    index = GramIndex.build(*sides(texts, entries), ["key"], threshold)
    candidates = collect_rows(
        index.candidates(threshold, together).select("text", "entry")
    )
    assert (
        similar_pairs
        and similar_pairs <= set(candidates)
        and len(candidates) == len(set(candidates))
    )


def test_longer_signatures_prune_more_random_login_pairs(rng, sides):
    logins = ["".join(rng.choices(ascii_lowercase, k=10)) for _ in range(4_000)]
    index = GramIndex.build(*sides(logins[:2_000], logins[2_000:]), ["key"], 0.8)
    for grams_per_signature, max_fraction in {2: 1e-2, 3: 1e-3, 4: 1e-4}.items():
        assert (
            count_candidate_pairs(index, 0.8, grams_per_signature)
            < max_fraction * 2_000**2
        )


def test_common_prefix_does_not_inflate_candidates(rng, sides):
    logins = ["ops." + "".join(rng.choices(ascii_lowercase, k=6)) for _ in range(800)]
    index = GramIndex.build(*sides(logins[:400], logins[400:]), ["key"], 0.8)
    assert index.candidates(0.8, 2).count() < 0.02 * 400**2


def test_sequential_logins_match_without_comparing_all_pairs(rng, sides, monkeypatch):
    def meetings_spy(index, *args):
        pairs_df = original_meetings(index, *args)
        pair_counts.append(pairs_df.select("_text", "_entry").distinct().count())
        return pairs_df

    pair_counts = []
    original_meetings = GramIndex.meetings
    monkeypatch.setattr(GramIndex, "meetings", meetings_spy)
    entries = [f"support.agent{number:04}" for number in range(1_500)]
    texts = [entry[:3] + entry[4:] for entry in rng.sample(entries, 300)]
    assert all(similarity(texts[0], entry) >= 0.7 for entry in entries)
    matches_df = best_matches(*sides(texts, entries), ["key"], 0.8)
    assert_same_rows(
        matches_df, [(0, text, f"{text[:3]}p{text[3:]}", 32 / 33) for text in texts]
    )
    assert sum(pair_counts) < 0.1 * len(texts) * len(entries)


def test_signature_matches_scale_linearly_for_long_repetitive_strings(sides):
    index = GramIndex.build(*sides(["a" * 5_000], ["a" * 5_001]), ["key"], 0.8)
    assert 0 < index.meetings(0.8, 3).count() < 40 * 5_000


def test_rejects_zero_threshold(sides):
    with pytest.raises(ValueError, match="above 0"):
        best_matches(*sides(["a"], ["b"]), ["key"], 0)
