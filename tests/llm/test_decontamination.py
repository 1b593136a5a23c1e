"""Test suffix-array search against a brute-force window scan. Benchmark items are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casetally.definitions import build_sql_definition
from casetally.llm import decontamination, queries
from casetally.llm.batches import lengths_to_offsets
from casetally.llm.decontamination import drop_contaminated, find_contamination
from casetally.llm.suffix_array import UNKNOWN, SuffixArray
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PLAIN_WORD,
    collect_by_id,
    connect_texts,
    extract_plain_words,
)
from tests.support.compare import assert_same_rows


@pytest.fixture
def items(spark):
    return lambda rows: spark.createDataFrame(rows, "item_id long, text string")


def common_prefix_length(a, b):
    return next(
        (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )


def brute_force_overlaps(texts, item_rows, window):
    documents, longest = {}, {}
    for doc_id, text in enumerate(texts):
        words, hit_positions, matched_items = extract_plain_words(text), set(), set()
        for item_id, item_text in item_rows:
            item_key = "" if item_id is None else str(item_id)
            item_words = extract_plain_words(item_text)
            for start, pos in np.ndindex(len(item_words), len(words)):
                if (
                    length := common_prefix_length(item_words[start:], words[pos:])
                ) >= min(window, len(item_words)):
                    hit_positions.update(range(pos, pos + length))
                    matched_items.add(item_key)
                    candidate = (-length, doc_id, pos)
                    longest[item_key, start] = min(
                        longest.get((item_key, start), candidate), candidate
                    )
        word_spans = [word.span() for word in PLAIN_WORD.finditer(text or "")]
        run_starts, run_ends = (
            sorted(pos for pos in hit_positions if pos + step not in hit_positions)
            for step in (-1, 1)
        )
        spans = [
            (a, b + 1, word_spans[a][0], word_spans[b][1])
            for a, b in zip(run_starts, run_ends)
        ]
        documents[doc_id] = (
            doc_id,
            len(words),
            len(hit_positions),
            sorted(matched_items),
            spans,
        )
    return documents, [
        (*key, doc_id, -neg_length, pos)
        for key, (neg_length, doc_id, pos) in longest.items()
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=70), min_size=1, max_size=4),
    st.lists(st.integers(0, 3), max_size=40),
)
def test_longest_matches_and_positions_agree_with_linear_scan(texts, query):
    words = np.array(sum(texts, []), np.int64)
    offsets = lengths_to_offsets(list(map(len, texts)))
    index = SuffixArray(words, offsets)
    query_ids = np.array(
        [word if word in words else UNKNOWN for word in query], np.int64
    )
    matches = index.longest_matches(query_ids, np.arange(len(query), 0, -1))
    assert matches.start.tolist() == np.flatnonzero(query_ids != UNKNOWN).tolist()
    for start, length, low, high, first in zip(
        *matches, index.first_occurrences(matches)
    ):
        lengths = [
            common_prefix_length(query[start:], t[pos:])
            for t in texts
            for pos in range(len(t))
        ]
        positions = [pos for pos, n in enumerate(lengths) if n == max(lengths)]
        assert (length, sorted(index.word_at[low:high]), first) == (
            max(lengths),
            positions,
            positions[0],
        )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 200, "block_chars": 250}])
def test_contamination_matches_brute_force_with_single_or_multiple_blocks(
    frame, items, sizes
):
    rng = random.Random(3)

    def generate_text(word_limit):
        words = rng.choices(["a", "B", "é", "É", "日本"], k=rng.randrange(word_limit))
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    texts = [*EDGE_CASE_TEXTS, *(generate_text(60) for _ in range(80))]
    item_rows = [
        (rng.choice([None, 2, 10, i]), generate_text(14) + "a b a") for i in range(25)
    ]
    item_rows += [item_rows[0], (7, None), (8, " !"), (9, "ONE"), (11, texts[-1])]
    docs = frame(texts, "items", "Spans", "digest", "id")
    result = find_contamination(docs, items(item_rows), window=4, **sizes)
    expected_documents, expected_matches = brute_force_overlaps(texts, item_rows, 4)
    assert collect_by_id(result.documents) == expected_documents
    assert_same_rows(result.longest_matches, expected_matches)


def test_matches_do_not_cross_document_or_item_boundaries(frame, items):
    docs = frame(["a b", "c d", "q r s t"]).coalesce(1)
    result = find_contamination(
        docs, items([(1, "a b c d"), (2, "p q r"), (3, "s t u")]), window=3
    )
    assert [row.n_hit for row in result.documents.collect()] == [0, 0, 0]


def test_long_repetitive_texts_are_searched_without_truncation(frame, items):
    suffix = " ".join(f"w{n}" for n in range(10))
    docs = frame(["ha " * 400_000 + suffix, "x" * 3_000_000])
    result = find_contamination(docs, items([(1, "Ha! " * 3_000), (2, suffix)]))
    counts_df = result.documents.drop("spans")
    assert_same_rows(counts_df, [(0, 400_010, 400_010, ["1", "2"]), (1, 1, 0, [])])
    full_matches_df = result.longest_matches.filter("item_word = 0")
    assert_same_rows(full_matches_df, [("1", 0, 0, 3_000, 0), ("2", 0, 0, 10, 400_000)])


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_drops_only_contaminated_rows(frame, items, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    texts = ["the Answer: 42", "the answer 42", "clean", "clean", None]
    docs = frame(texts, "row", "digest", "a.b", ids=[1, None, 1, 1, None])
    clean_df = drop_contaminated(docs, items([(1, "answer 42")]))
    assert clean_df.columns == docs.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"), [(1, "clean"), (1, "clean"), (None, None)]
    )


def test_handles_empty_corpus_or_benchmark(frame, items):
    assert find_contamination(frame([]), items([(1, "a")])).documents.count() == 0
    result = find_contamination(frame(["a", "a", None], ids=[1, 1, None]), items([]))
    assert_same_rows(result.documents, [(1, 1, 0, [], [])] * 2 + [(None, 0, 0, [], [])])
    assert result.longest_matches.count() == 0


def test_benchmark_overlap_matches_sql_definition(spark, sample_dir):
    with connect_texts(sample_dir) as connection:
        expected = connection.sql(build_sql_definition("benchmark_overlap")).fetchall()
    assert 0 < sum(row[-1] for row in expected) < len(expected) / 5
    assert_same_rows(queries.benchmark_overlap(spark, sample_dir), expected)
