"""Build word shingle sets for a corpus, each ordered by ascending shingle frequency.

A shingle is identified by a 64-bit hash, and a set by its size and a 64-bit fingerprint. Shuffles
identify a set by its row number, or *node*, so a shingle takes about eight bytes regardless of
corpus size. One extra posting per set, its *label*, holds the fingerprint and the negated size.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.llm.batches import (
    Batches,
    flatten_bytes,
    list_array,
    map_column,
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    releasing,
    run_starts,
    slice_batches,
    true_runs,
)
from casetally.llm.frames import (
    shuffle_checksum_retries,
    column,
    with_partition_row_number,
    stored,
    text_or_empty,
)
from casetally.llm.postings import BLOCK_SCHEMA, Postings, HashRangePartitioner

SET_KEY = ["size", "fingerprint"]

_BUCKET_POSTINGS = 1_500_000
_POSTINGS_PER_BATCH = 1_000_000
_BROADCAST_SHINGLES = 1_000_000
_SAMPLED_ONE_IN = 256
_MAX_SEEN_SETS = 200_000


class ShingledCorpus(NamedTuple):
    """``members`` holds the ``id``, ``size`` and ``fingerprint`` of every input row.

    ``sets`` has one row per distinct set with enough shared shingles to be a match candidate: its
    ``size`` and ``fingerprint``, a ``node`` id, its ``shared`` shingles ordered rarest first, and
    ``typicality``, the mean log frequency of its shingles.
    """

    members: DataFrame
    sets: DataFrame


def shingle_corpus(
    docs: DataFrame, key: str, text: str, shingle_size: int, min_shared_percent: int
) -> ShingledCorpus:
    """Compute corpus-wide shingle frequencies and join them back to each set.

    A shingle unique to one set contributes to no intersection, so only the set's size reflects it.
    Having the lowest frequency, it implicitly sorts before the ``shared`` shingles. Duplicate sets
    are counted once per task that reads them, which affects the global order but loses no matches.
    """
    texts_df = docs.select(column(key).alias("id"), text_or_empty(text).alias("text"))
    fingerprints_df = stored(
        _fingerprint_and_sample(texts_df, shingle_size), "shingle-sizes"
    )
    n_postings = fingerprints_df.agg(F.sum("size")).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    partitioner = HashRangePartitioner(
        max(parallelism, math.ceil(n_postings / _BUCKET_POSTINGS))
    )
    hot_shingles = _find_hot_shingles(
        fingerprints_df, n_postings / partitioner.n_buckets / 16
    )

    def shingle_partition_key(postings: Postings) -> np.ndarray:
        partition_keys = postings.value.copy()
        needs_salt = hot_shingles.frequency_of(postings.value) > 0
        needs_salt &= postings.number == 0
        partition_keys[needs_salt] ^= _set_partition_key(postings.take(needs_salt))
        return partition_keys

    @releasing
    def emit_postings(texts: Batches) -> Batches:
        for postings in _iter_posting_batches(texts, shingle_size):
            yield partitioner.send(postings, shingle_partition_key(postings))

    @releasing
    def count_shingles(blocks: Batches) -> Batches:
        postings = Postings.received(blocks)
        filtered = Postings.joined(
            [_deduplicate_labels(postings), _shared(postings, hot_shingles)]
        ).by_node()
        yield partitioner.send(filtered, _set_partition_key(filtered))

    @releasing
    def assemble_sets(blocks: Batches) -> Batches:
        yield _build_ordered_sets(Postings.received(blocks), min_shared_percent)

    postings_df = with_partition_row_number(texts_df.select("text"), "node").mapInArrow(
        emit_postings, BLOCK_SCHEMA
    )
    counts_df = partitioner.deliver(postings_df, shingle_partition_key).mapInArrow(
        count_shingles, BLOCK_SCHEMA
    )
    sets_df = partitioner.deliver(counts_df, _set_partition_key).mapInArrow(
        assemble_sets,
        "size int, fingerprint long, node long, typicality float, shared array<long>",
    )
    with shuffle_checksum_retries(docs.sparkSession):
        return ShingledCorpus(
            fingerprints_df.select("id", *SET_KEY), stored(sets_df, "shingle-sets")
        )


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, and the per-text offsets."""
    word_hashes, word_offsets = _hash_words(texts)
    n_words = np.diff(word_offsets)
    # Zero-pad each text so that one shorter than the shingle size yields a single shingle.
    padded = np.zeros(len(word_hashes) + shingle_size * len(n_words), np.uint64)
    padded[
        np.arange(len(word_hashes)) + shingle_size * parent_indices(word_offsets)
    ] = word_hashes
    windows = np.zeros(len(padded) - shingle_size, np.uint64)
    for shift in range(shingle_size):
        windows *= np.uint64(0x9E3779B97F4A7C15)
        windows += padded[shift : shift + len(windows)]

    offsets = lengths_to_offsets(np.maximum(n_words - shingle_size + 1, n_words > 0))
    text_indices = parent_indices(offsets)
    offset_deltas = (word_offsets - offsets)[:-1] + shingle_size * np.arange(
        len(n_words)
    )
    hashes = splitmix64(
        windows[np.arange(len(text_indices)) + offset_deltas[text_indices]]
    ).view(np.int64)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    distinct_indices = run_starts(text_indices, hashes)
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash words in eight-byte blocks, mixing in each block's distance from the end of the word."""
    data, offsets = flatten_bytes(texts)
    starts, ends = true_runs((data != 32) & ((data < 9) | (data > 13)), offsets)
    uint64_windows = np.ndarray(
        len(data), "<u8", data.tobytes().lower() + bytes(8), strides=(1,)
    )
    block_offsets = lengths_to_offsets((ends - starts + 7) >> 3)
    word_indices = parent_indices(block_offsets)
    block_starts = (starts - 8 * block_offsets[:-1])[word_indices] + 8 * np.arange(
        len(word_indices)
    )
    remaining = ends[word_indices] - block_starts
    blocks = uint64_windows[block_starts] << (8 * np.maximum(8 - remaining, 0)).view(
        np.uint64
    )
    hashes = _segment_sums(
        splitmix64(splitmix64(blocks) + remaining.view(np.uint64)), block_offsets
    )
    return hashes, np.searchsorted(starts, offsets)


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(
        np.concatenate([np.zeros(1, values.dtype), values.cumsum()])[offsets]
    )


class _HotShingles(NamedTuple):
    """Shingles too frequent for one bucket. They are salted and ranked by estimated frequency."""

    shingles: pa.Array
    frequencies: np.ndarray

    def frequency_of(self, shingles: np.ndarray) -> np.ndarray:
        """Return each shingle's estimated frequency, or 0 if it is not hot."""
        indices = pc.index_in(shingles, self.shingles).fill_null(len(self.shingles))
        return np.append(self.frequencies, np.int32(0))[indices.to_numpy()]


def _fingerprint_and_sample(texts_df: DataFrame, shingle_size: int) -> DataFrame:
    """Compute each row's set key, plus a ``sample`` column with the shingles of hash-sampled sets."""

    def fingerprint_batch(texts: pa.Array) -> list:
        hashes, offsets = shingle_sets(texts, shingle_size)
        sizes = np.diff(offsets)
        fingerprints = _segment_sums(hashes, offsets)
        is_sampled = fingerprints % _SAMPLED_ONE_IN == 0
        sample = list_array(
            hashes[is_sampled.repeat(sizes)], lengths_to_offsets(sizes * is_sampled)
        )
        return [sizes, fingerprints, sample]

    output_schema = "size int, fingerprint long, sample array<long>"
    return map_column(
        texts_df, F.col("text"), ["id"], output_schema, lambda: fingerprint_batch
    )


def _find_hot_shingles(fingerprints_df: DataFrame, least: float) -> _HotShingles:
    """Find hot shingles in the sample. They affect work distribution, never the matches found.

    The sample spans the corpus, so it detects a hot shingle even if spread thinly across the input.
    """
    sampled_df = fingerprints_df.filter("size(sample) > 0").dropDuplicates(SET_KEY)
    counts_df = (
        sampled_df.select(F.explode("sample").alias("hash")).groupBy("hash").count()
    )
    hot_df = counts_df.filter(F.col("count") > max(least / _SAMPLED_ONE_IN, 1))
    table = hot_df.orderBy(F.desc("count"), "hash").limit(_BROADCAST_SHINGLES).toArrow()
    frequencies = np.minimum(
        table["count"].to_numpy() * _SAMPLED_ONE_IN, np.iinfo(np.int32).max
    )
    return _HotShingles(table["hash"].combine_chunks(), frequencies.astype(np.int32))


def _set_partition_key(postings: Postings) -> np.ndarray:
    return splitmix64(postings.node.view(np.uint64)).view(np.int64)


def _iter_posting_batches(texts: Batches, shingle_size: int) -> Iterator[Postings]:
    """Yield the postings for a task's texts in batches large enough to fill their blocks."""
    seen, buffer = set(), []
    for batch in slice_batches(texts):
        if len(seen) > _MAX_SEEN_SETS:
            seen.clear()
        hashes, offsets = shingle_sets(batch["text"], shingle_size)
        buffer.append(
            _build_unseen_postings(batch["node"].to_numpy(), hashes, offsets, seen)
        )
        if sum(len(chunk.node) for chunk in buffer) >= _POSTINGS_PER_BATCH:
            postings, buffer = Postings.joined(buffer), []
            yield postings
    yield Postings.joined(buffer)


def _build_unseen_postings(
    nodes: np.ndarray, hashes: np.ndarray, offsets: np.ndarray, seen: set
) -> Postings:
    """Build label and shingle postings for sets not yet in ``seen``, and add their keys to it."""
    sizes = np.diff(offsets)
    fingerprints = _segment_sums(hashes, offsets)
    is_new = sizes > 0
    for row, key in enumerate(zip(sizes.tolist(), fingerprints.tolist())):
        is_new[row] &= key not in seen
        seen.add(key)
    values = np.insert(hashes, offsets[:-1], fingerprints)
    numbers = np.insert(np.zeros(len(hashes), np.int32), offsets[:-1], -sizes)
    return Postings(nodes.repeat(sizes + 1), values, numbers).take(
        is_new.repeat(sizes + 1)
    )


def _deduplicate_labels(postings: Postings) -> Postings:
    """Keep the first label per distinct set. Labels of identical sets share a partition."""
    labels = postings.take(postings.number < 0)
    labels = labels.take(np.lexsort(labels))
    return labels.take(run_starts(labels.value, labels.number))


def _shared(postings: Postings, hot_shingles: _HotShingles) -> Postings:
    """Return postings for shingles that occur more than once, with the frequency in ``number``."""
    order = np.argsort(postings.value)
    nodes, shingles, _ = postings.take(order[postings.number[order] == 0])
    starts = run_starts(shingles)
    run_lengths = np.diff(starts, append=len(shingles))
    hot_frequencies = hot_shingles.frequency_of(shingles[starts])
    frequencies = (
        np.where(hot_frequencies > 0, hot_frequencies, run_lengths)
        .astype(np.int32)
        .repeat(run_lengths)
    )
    return Postings(nodes, shingles, frequencies).take(frequencies > 1)


def _build_ordered_sets(postings: Postings, min_shared_percent: int) -> pa.RecordBatch:
    labels = postings.take(postings.number < 0).by_node()
    shared = postings.take((postings.number > 0) & np.isin(postings.node, labels.node))
    shared = shared.take(np.lexsort((shared.value, shared.number, shared.node)))
    offsets = np.append(np.searchsorted(shared.node, labels.node), len(shared.node))
    sizes = -labels.number
    mean_log_frequency = (
        _segment_sums(np.log2(shared.number, dtype=float), offsets) / sizes
    )
    columns = {
        "size": sizes,
        "fingerprint": labels.value,
        "node": labels.node,
        "typicality": mean_log_frequency.astype(np.float32),
        "shared": list_array(shared.value, offsets),
    }
    thresholds = min_shared_percent * sizes.astype(np.int64)
    return pa.record_batch(columns).filter(100 * np.diff(offsets) >= thresholds)
