"""Detect and remove training documents that contain verbatim overlaps with benchmark items.

Each task splits its documents into shards, builds a word-level suffix array per shard, and
binary-searches it for every suffix of every item. Document text is never shuffled. The benchmark
is broadcast in size-bounded blocks, and each block requires one pass over the corpus.

Text is tokenized by :mod:`casetally.llm.plain_words`. A *window* is an n-gram of ``window``
consecutive words from an item. A shorter item counts as a single window, unless it has no words.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from casetally.llm.batches import (
    Batches,
    chunk_rows,
    list_array,
    map_batches,
    lengths_to_offsets,
    parent_indices,
    slice_batches,
    true_runs,
)
from casetally.llm.frames import column, stored, text_or_empty
from casetally.llm.plain_words import PlainWords
from casetally.llm.suffix_array import UNKNOWN, Matches, SuffixArray
from casetally.operators.columns import let
from casetally.operators.joins import BROADCAST_ROWS, first_per_key, lookup, stack

_FINDINGS_SCHEMA = """
    n_words long,
    items array<string>,
    spans array<struct<first_word: long, end_word: long, start: long, end: long>>,
    longest array<struct<item_id: string, item_word: long, length: long, first_word: long>>
"""


class Contamination(NamedTuple):
    """Overlap between a corpus and a benchmark. Word indices are 0-based and ends are exclusive.

    ``documents`` has one row per input row: its key, ``n_words``, ``n_hit`` (the number of words
    covered by a matched window), ``items`` (the sorted string ids of items with a matched window)
    and ``spans``. Spans are contiguous ranges of matched words, from ``first_word`` to ``end_word``
    in words and from ``start`` to ``end`` in code points.

    ``longest_matches`` has one row per benchmark suffix (``item_id``, ``item_word``) that matches
    for at least a full window: the ``length`` of its longest verbatim match in the corpus, and the
    document key and ``first_word`` of that match. Ties are broken by smallest key (nulls last),
    then by earliest word.
    """

    documents: DataFrame
    longest_matches: DataFrame


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = 2 * 2**20,
    block_chars: int = 8 * 2**20,
) -> Contamination:
    """Search each document's full text for the items (``item_id``, ``text``) in ``benchmark``.

    Null or empty text has no words and is never contaminated. Duplicate documents each get a row,
    and other columns are ignored. Items with the same id count as one, and a null id is treated as
    an empty string. An empty corpus returns no rows; an empty benchmark flags no documents. Texts
    are never split, so a shard or block may exceed its size limit by at most one text. Results do
    not depend on ``shard_bytes`` or ``block_chars``.
    """
    rows = docs.select(column(key), _digest(text), text_or_empty(text))
    rows = rows.toDF("id", "digest", "text")
    results = []
    for block in _iter_benchmark_blocks(benchmark, block_chars):
        items = docs.sparkSession.sparkContext.broadcast(block)
        hits = _search_block(rows, items, window, shard_bytes)
        results.append(
            stored(hits.where("size(spans) > 0") if results else hits, "benchmark-hits")
        )
        items.destroy()

    n_hit = "aggregate(spans, 0L, (n, span) -> n + span.end_word - span.first_word) AS n_hit"
    documents = _merge_block_results(*results).selectExpr(
        "id", "n_words", n_hit, "items", "spans"
    )
    candidates = stack(*results).select("id", F.inline("longest"))
    order = F.expr("(-length, id IS NULL, id, first_word)")
    longest = first_per_key(candidates, ["item_id", "item_word"], order)
    return Contamination(
        *(df.withColumnRenamed("id", key) for df in (documents, longest))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return rows that match no window, preserving all columns, duplicates and null texts."""
    rows = docs.select(column(key), _digest(text), column(text), F.struct("*"))
    rows = rows.toDF("id", "digest", "text", "row")
    findings = find_contamination(rows, benchmark, window, key="digest").documents
    hits = stored(
        findings.where("n_hit > 0").select("digest").distinct(), "contaminated-texts"
    )
    hits, salt_by = (
        (F.broadcast(hits), None) if hits.count() <= BROADCAST_ROWS else (hits, "id")
    )
    return lookup(rows.drop("text"), hits, ["digest"], "left_anti", salt_by).select(
        "row.*"
    )


def _digest(text: str) -> Column:
    return F.unhex(F.md5(text_or_empty(text)))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[tuple[str, str]]]:
    """Yield the distinct items in one or more blocks, holding one block in memory at a time."""
    items = benchmark.select(text_or_empty("item_id"), text_or_empty("text")).toDF(
        "id", "text"
    )
    total_chars = items.agg(F.sum(F.length("id") + F.length("text"))).first()[0] or 0
    rows = (
        items.distinct().repartition(1 + total_chars // block_chars).toLocalIterator()
    )
    blocks = chunk_rows(map(tuple, rows), block_chars)
    yield next(blocks, [])
    yield from blocks


def _search_block(
    rows: DataFrame, items: Broadcast, window: int, shard_bytes: int
) -> DataFrame:
    findings_schema = StructType.fromDDL(_FINDINGS_SCHEMA)
    schema = StructType([*rows.drop("text").schema, *findings_schema])
    arrow_types = [to_arrow_type(field.dataType) for field in findings_schema]

    def search_partition(batches: Batches) -> Batches:
        block = _ItemBlock(items.value, window)
        for shard in slice_batches(batches, shard_bytes):
            *passthrough, texts = shard.take(pc.sort_indices(shard.columns[0])).columns
            findings = map(
                pa.Array.cast, block.findings(PlainWords(texts)), arrow_types
            )
            yield pa.record_batch([*passthrough, *findings], schema.names)

    return map_batches(rows, search_partition, schema)


class _ItemBlock:
    """A block of benchmark items, tokenized once and reused across shards."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self._ids = pa.array([item_id for item_id, _ in items], pa.string())
        self._words = words = PlainWords(
            pa.array([text for _, text in items], pa.large_string())
        )
        item_lengths = np.diff(words.offsets)[words.owner]
        self._places = words.places()
        self._rest = item_lengths - self._places
        self._window = np.minimum(item_lengths, window)

    def findings(self, shard: PlainWords) -> list[pa.Array]:
        """Compute the ``_FINDINGS_SCHEMA`` columns for the documents in a shard."""
        index = SuffixArray(shard.ids, shard.offsets)
        vocab_map = pc.index_in(self._words.spellings, shard.spellings).fill_null(
            UNKNOWN
        )
        query = vocab_map.to_numpy()[self._words.ids]
        longest = self._whole_windows(index.longest_matches(query, self._rest))

        # Documents with shorter matches are contaminated too, so cap each match at one window.
        masked = np.where(
            _coverage_mask(longest.start, longest.length, len(query)), query, UNKNOWN
        )
        max_lengths = np.minimum(self._rest, self._window)
        windows = self._whole_windows(index.longest_matches(masked, max_lengths))
        return [
            pa.array(np.diff(shard.offsets)),
            *self._hits(windows, index, shard),
            self._located(longest, index.first_occurrences(longest), shard),
        ]

    def _whole_windows(self, matches: Matches) -> Matches:
        return matches.take(matches.length >= self._window[matches.start])

    def _item_ids(self, matches: Matches) -> pa.Array:
        return self._ids.take(self._words.owner[matches.start])

    def _hits(
        self, windows: Matches, index: SuffixArray, shard: PlainWords
    ) -> list[pa.Array]:
        """Return item ids and spans per document, looking up each distinct window only once."""
        window_keys = windows.low * (windows.length.max(initial=0) + 1) + windows.length
        _, first_indices, inverse = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        distinct = windows.take(first_indices)
        offsets = lengths_to_offsets(distinct.high - distinct.low)
        window_ids = parent_indices(offsets)
        pos = index.word_at[
            distinct.low[window_ids] + np.arange(len(window_ids)) - offsets[window_ids]
        ]

        items_by_window = _group_into_sets(
            inverse.tolist(), self._item_ids(windows).to_pylist()
        )
        items = [[]] * (len(shard.offsets) - 1)
        for doc, hits in _group_into_sets(
            shard.owner[pos].tolist(), window_ids.tolist()
        ).items():
            items[doc] = sorted(set().union(*map(items_by_window.get, hits)))

        first, end = true_runs(
            _coverage_mask(pos, distinct.length[window_ids], len(shard.ids)),
            shard.offsets,
        )
        doc_starts = shard.offsets[shard.owner[first]]
        bounds = [
            first - doc_starts,
            end - doc_starts,
            *shard.code_points(first, end - 1),
        ]
        spans = pa.StructArray.from_arrays(
            bounds, ["first_word", "end_word", "start", "end"]
        )
        spans = list_array(spans, np.searchsorted(first, shard.offsets))
        return [pa.array(items, pa.list_(pa.string())), spans]

    def _located(self, longest: Matches, at: np.ndarray, shard: PlainWords) -> pa.Array:
        """Group benchmark suffixes by the document containing their longest match in the shard."""
        longest = longest.take(np.argsort(at))
        at = np.sort(at)
        fields = {
            "item_id": self._item_ids(longest),
            "item_word": self._places[longest.start],
            "length": longest.length,
            "first_word": at - shard.offsets[shard.owner[at]],
        }
        matches = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return list_array(matches, np.searchsorted(at, shard.offsets))


def _coverage_mask(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    n_starts, n_ends = (
        np.bincount(pos, minlength=size + 1) for pos in (starts, starts + lengths)
    )
    return np.cumsum(n_starts - n_ends)[:size] > 0


def _group_into_sets(keys: Iterable, values: Iterable) -> dict:
    groups = defaultdict(set)
    for key, value in zip(keys, values):
        groups[key].add(value)
    return groups


def _merge_block_results(first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Merge items and spans from later passes into the first pass, joining on the text digest."""
    if not other_dfs:
        return first_df
    by_digest = stack(*(df.dropDuplicates(["digest"]) for df in other_dfs)).groupBy(
        "digest"
    )
    aggs = (
        F.flatten(F.collect_list(name)).alias(f"more_{name}")
        for name in ("items", "spans")
    )
    joined = lookup(first_df, by_digest.agg(*aggs), ["digest"], salt_by="id")
    items, spans = (
        F.expr(f"{n} || coalesce(more_{n}, array())") for n in ("items", "spans")
    )
    merged = {
        "items": F.sort_array(F.array_distinct(items)),
        "spans": _merge_spans(spans),
    }
    return joined.withColumns(merged)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans by sorting starts and ends, then splitting at gaps."""

    def merge_sorted(bounds: Column) -> Column:
        def follows_gap(i: Column) -> Column:
            prev_end = F.get(bounds.ends, i - 1).end_word
            return F.coalesce(
                F.get(bounds.starts, i).first_word > prev_end, F.lit(True)
            )

        def make_span(start: Column, end: Column) -> Column:
            return start.withField("end_word", end.end_word).withField("end", end.end)

        starts = F.filter(bounds.starts, lambda _, i: follows_gap(i))
        return F.zip_with(
            starts, F.filter(bounds.ends, lambda _, i: follows_gap(i + 1)), make_span
        )

    ends = F.sort_array(
        F.transform(spans, lambda span: span.dropFields("first_word", "start"))
    )
    return let(
        F.struct(F.sort_array(spans).alias("starts"), ends.alias("ends")), merge_sorted
    )
