"""Tests for splitting documents into pieces and packing them into sequences."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casetally.errors import InputError
from casetally.llm import packing, queries
from casetally.llm.packing_plan import plan_layouts
from casetally.llm.vocabulary import load_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, load_reference_tokenizer


def checked_sequence_lengths(rows, capacity):
    """Return the token count per sequence, asserting there are no gaps, overlaps or overflows."""
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.sampled_from([1, 2, 3, 7, 10**12])))
def test_plan_assigns_each_piece_exactly_once(histogram):
    assigned_counts = Counter()
    for runs, n_sequences in plan_layouts(histogram, 40):
        assert n_sequences > 0 and sum(length * count for length, count in runs) <= 40
        for length, count in runs:
            assigned_counts[length] += count * n_sequences
    assert assigned_counts == histogram


def min_sequence_count(lengths, capacity):
    states = {()}
    for length in lengths:
        placements = (([*bins, 0], i) for bins in states for i in range(len(bins) + 1))
        candidates = (
            [*bins[:i], bins[i] + length, *bins[i + 1 :]] for bins, i in placements
        )
        states = {
            tuple(sorted(filter(None, bins)))
            for bins in candidates
            if max(bins) <= capacity
        }
    return min(map(len, states))


def test_small_plans_are_within_one_sequence_of_optimal():
    excess = []
    for lengths in np.random.default_rng(0).integers(1, 28, size=(300, 8)).tolist():
        n_sequences = sum(
            layout.sequences for layout in plan_layouts(Counter(lengths), 40)
        )
        excess.append(n_sequences - min_sequence_count(lengths, 40))
    assert set(excess) <= {0, 1} and np.mean(excess) < 0.05


def test_complement_matching_is_optimal_on_best_fit_worst_case():
    # The classic worst case for best-fit decreasing, which needs 11 sequences.
    plan = plan_layouts({51: 6, 27: 6, 26: 6, 23: 12}, 100)
    assert sum(layout.sequences for layout in plan) == 9


def test_plan_is_near_optimal_for_long_sequences():
    lengths = np.random.default_rng(0).lognormal(7, 1, 50_000).astype(int) % 8192 + 1
    plan = plan_layouts(Counter(lengths.tolist()), 8192)
    assert sum(layout.sequences for layout in plan) <= 1.001 * lengths.sum() / 8192


def test_edge_case_texts_round_trip_through_packing(frame):
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    texts = [*EDGE_CASE_TEXTS, " a" * 15, " a" * 16, " a" * 31, " long text" * 3_000]
    docs = frame(texts, "Length", "offset", "rank")
    vocabulary = load_vocabulary("byte_bpe_50k.json")
    pieces = packing.split_into_pieces(
        docs, vocabulary, 16, 2, keep=["doc_id", "Length", "offset", "rank"]
    )
    packed = packing.pack_sequences(pieces, 16)
    rows = sorted(packed.collect(), key=lambda row: row.piece)
    checked_sequence_lengths(rows, 16)
    tokens = {
        s.sequence_id: np.frombuffer(s.ids, "<u4")
        for s in packing.sequences(packed).collect()
    }
    recovered = defaultdict(list)
    for row in rows:
        assert row.start == len(recovered[row.doc_id]) and (
            row.piece == 0 or row.length == 16
        )
        recovered[row.doc_id] += tokens[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    for i, text in enumerate(texts):
        assert recovered[i] == tokenizer.encode(
            text or "", add_special_tokens=False
        ).ids + [2]


def test_packs_all_duplicate_rows_with_skewed_lengths(spark, as_if_large):
    rows = [(None, 0, 5)] * 300 + [(i, 0, 5) for i in range(700)]
    packed = packing.pack_sequences(
        spark.createDataFrame(rows, "doc_id long, piece int, length int"), 20
    )
    assert checked_sequence_lengths(packed.collect(), 20) == dict.fromkeys(
        range(250), 20
    )


@pytest.mark.parametrize("n_pieces", [4_000, 32_000])
def test_task_size_stays_bounded_as_corpus_grows(spark, as_if_large, n_pieces):
    length_expr = "IF(id % 3 = 0, 1 + id % 16, 16) AS length"
    pieces = spark.range(n_pieces).selectExpr("id AS doc_id", "0 AS piece", length_expr)
    packed = packing.pack_sequences(pieces, 16, task_tokens=16_000)
    rows = packed.selectExpr("*", "spark_partition_id() AS task").collect()
    tokens_per_task = Counter()
    for row in rows:
        tokens_per_task[row.task] += row.length
    assert (
        len(rows) == n_pieces
        and checked_sequence_lengths(rows, 16).total() == tokens_per_task.total()
    )
    assert max(tokens_per_task.values()) < 2 * 16_000


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    schema = "doc_id long, piece int, length long"
    assert packing.pack_sequences(spark.createDataFrame([], schema), 8).count() == 0
    with pytest.raises(InputError, match="2 pieces"):
        packing.pack_sequences(
            spark.createDataFrame([(1, 0, 9), (2, 0, None)], schema), 8
        )


def test_packed_documents_query_is_within_one_percent_of_lower_bound(
    spark, sample_dir, sample_docs
):
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    token_ids = {
        i: np.array(tokenizer.encode(d["text"]).ids + [2], "<u4")
        for i, d in sample_docs.items()
    }
    rows = queries.packed_documents(spark, sample_dir).collect()
    assert all(
        r.ids_crc32 == zlib.crc32(token_ids[r.doc_id][r.start :][: r.length])
        for r in rows
    )
    sequence_lengths = checked_sequence_lengths(rows, 1024)
    n_tokens = sum(map(len, token_ids.values()))
    assert sequence_lengths.total() == n_tokens
    assert len(sequence_lengths) <= math.ceil(1.01 * n_tokens / 1024)
