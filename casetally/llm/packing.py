"""Pack tokenised documents into training sequences with little padding and no unnecessary splits.

Pieces of equal length are interchangeable, so packing is planned once for the whole corpus from the
length histogram (:mod:`casetally.llm.packing_plan`). Spark then ranks the pieces within each
length, and a piece's rank determines its slot in the plan.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casetally.errors import InputError
from casetally.llm.batches import (
    Batches,
    binary_array,
    map_batches,
    lengths_to_offsets,
    parent_indices,
    slice_batches,
)
from casetally.llm.bpe import Encoder
from casetally.llm.frames import passthrough_columns, column, stored, text_or_empty
from casetally.llm.packing_plan import Layout, plan_layouts
from casetally.llm.vocabulary import Vocabulary

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)
# Buckets are hash-partitioned across tasks, so each task needs several to balance the load.
_SPLITS_PER_TASK = 16


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns the ``keep`` columns plus ``piece`` (0-based), ``start``, ``length`` and ``ids``, which
    replace any columns of the same name. All pieces of a document except the first are full. A null
    or empty text yields one piece containing only ``end_id``. Duplicate rows yield duplicate pieces.
    """
    piece_schema = StructType.fromDDL("piece int, start long, length long, ids binary")
    rows = docs.select(
        *passthrough_columns(keep, piece_schema.names), text_or_empty(text).alias("ids")
    )
    schema = StructType([*rows.schema.fields[:-1], *piece_schema.fields])

    def encode_and_split(batches: Batches) -> Batches:
        encoder = Encoder(vocabulary)
        for batch in slice_batches(batches):
            *passthrough, texts = batch.columns
            ids, offsets = encoder.encode(texts)
            token_counts = np.diff(offsets) + 1
            piece_offsets = lengths_to_offsets(-(-token_counts // capacity))
            doc_idx = parent_indices(piece_offsets)
            piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
            end = (token_counts[doc_idx] - 1) % capacity + 1 + piece_idx * capacity
            start = np.maximum(end - capacity, 0)
            tokens = binary_array(
                np.insert(ids, offsets[1:], end_id), lengths_to_offsets(end - start)
            )
            piece_columns = [
                piece_idx.astype(np.int32),
                start,
                end - start,
                tokens.cast(pa.binary()),
            ]
            yield pa.record_batch(
                [*(values.take(doc_idx) for values in passthrough), *piece_columns],
                schema.names,
            )

    return map_batches(rows, encode_and_split, schema)


def pack_sequences(
    pieces: DataFrame,
    capacity: int,
    key: Sequence[str] = ("doc_id", "piece"),
    task_tokens: int = 2**22,
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0, filled without gaps and at most ``capacity`` long. The ``key``
    columns order pieces of equal ``length``; rows with duplicate keys still get separate slots.
    Raises :class:`InputError` if a length is null or outside 1 to ``capacity``. Other columns pass
    through, except any with the same name as the two new ones. Empty input gives empty output.

    Each task ranks pieces totalling about ``task_tokens`` tokens, regardless of corpus size.
    """
    pieces = stored(
        pieces.select(*passthrough_columns(pieces.columns, ["sequence_id", "offset"])),
        "pieces",
    )
    length = F.when(F.col("length").between(1, capacity), F.col("length").cast("int"))
    histogram = dict(pieces.groupBy(length).count().collect())
    if None in histogram:
        raise InputError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    rows = pieces.select(
        F.struct("*").alias("row"),
        F.struct(*map(column, key)).alias("key"),
        length.alias("length"),
    )
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_layouts(histogram, capacity))
    )
    with_slots = _rank_within_length(rows, histogram, task_tokens).join(
        F.broadcast(slots), "length"
    )
    return with_slots.filter("first_rank <= rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and the ``piece_offsets`` where attention resets.

    The piece and token counts of each aggregation group are bounded by the sequence capacity.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.offset AS piece_offsets",
        )
    )


def _rank_within_length(
    rows: DataFrame, histogram: Mapping[int, int], task_tokens: int
) -> DataFrame:
    """Assign 0-based ranks within each length, salting frequent lengths into buckets (``share``).

    Each bucket's starting rank is sent to the task holding it, so rows are shuffled only once.
    """
    tokens_by_length = [
        length * histogram.get(length, 0)
        for length in range(max(histogram, default=0) + 1)
    ]
    bucket_counts = [
        1 + n_tokens * _SPLITS_PER_TASK // task_tokens for n_tokens in tokens_by_length
    ]
    n_buckets = F.expr(f"array({', '.join(map(str, bucket_counts))})[length]")
    rows = rows.withColumn("share", F.pmod(F.xxhash64("key"), n_buckets))

    start_rank = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - F.col("count")
    bucket_offsets = (
        rows.groupBy("length", "share").count().withColumn("earlier", start_rank)
    )
    partitioned = rows.repartition(
        1 + sum(tokens_by_length) // task_tokens, "length", "share"
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "share").orderBy("key")) - 1
    )
    ranked = partitioned.withColumn("within", local_rank).join(
        bucket_offsets, ["length", "share"]
    )
    return ranked.selectExpr("row", "length", "earlier + within AS rank")


def _build_slot_table(layouts: Iterable[Layout]) -> pa.Table:
    """Build a table mapping each run of each layout to the range of piece ranks assigned to it."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for runs, n_sequences in layouts:
        offset = 0
        for length, copies in runs:
            first_rank = next_rank[length]
            next_rank[length] += copies * n_sequences
            slots.append(
                (length, first_rank, next_rank[length], copies, sequence_id, offset)
            )
            offset += copies * length
        sequence_id += n_sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, 6).T), names=_SLOT_COLUMNS
    )
