"""Shuffle postings into buckets at a per-posting cost that is independent of the bucket count.

With one row per posting, row headers would dominate the shuffle. Postings are instead packed into
binary blocks and sorted by node, so node IDs can be stored as small deltas. Each task writes to a
bounded number of partitions to keep blocks large; higher bucket counts need extra shuffle hops.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casetally.llm.batches import Batches, splitmix64, releasing, run_starts

BLOCK_SCHEMA = "bucket int, node binary, value binary, number binary"

_FAN_OUT = 8_192
_FIELD_DTYPES = {"node": np.int64, "value": np.int64, "number": np.int32}


class Postings(NamedTuple):
    """Columnar postings, each with a ``node``, a 64-bit hash ``value`` and a ``number`` payload."""

    node: np.ndarray
    value: np.ndarray
    number: np.ndarray

    def take(self, rows: np.ndarray) -> "Postings":
        """Select postings by index array or boolean mask."""
        return Postings(*(values[rows] for values in self))

    def by_node(self) -> "Postings":
        """Sort by node, value and number, so the send order is independent of the input order."""
        return self.take(np.lexsort(self[::-1]))

    @staticmethod
    def joined(parts: list["Postings"]) -> "Postings":
        """Concatenate postings in order."""
        empty = [np.zeros(0, dtype) for dtype in _FIELD_DTYPES.values()]
        return Postings(*map(np.concatenate, zip(empty, *parts)))

    @staticmethod
    def received(batches: Batches) -> "Postings":
        """Decode all postings from batches of binary blocks."""
        parts = []
        for batch in batches:
            for block in zip(*(batch[name] for name in _FIELD_DTYPES)):
                deltas, *rest = map(_from_byte_planes, block, _FIELD_DTYPES.values())
                parts.append(Postings(deltas.cumsum(), *rest))
        return Postings.joined(parts)


class HashRangePartitioner:
    """Routes postings to at least ``min_buckets`` partitions, each covering a hash range."""

    def __init__(self, min_buckets: int):
        # After each hop, a posting is in the group of ``span`` adjacent partitions with its target.
        self.spans = [1]
        while self.spans[0] * _FAN_OUT < min_buckets:
            n_groups = math.ceil(min_buckets / (self.spans[0] * _FAN_OUT))
            self.spans.insert(0, self.spans[0] * min(n_groups, _FAN_OUT))
        self.n_buckets = math.ceil(min_buckets / self.spans[0]) * self.spans[0]

    def send(
        self, postings: Postings, partition_keys: np.ndarray, hop: int = 0
    ) -> pa.RecordBatch:
        """Encode node-sorted postings into one block per destination partition for this hop."""
        span = self.spans[hop]
        high_bits = partition_keys.view(np.uint64) >> np.uint64(32)
        salt = (
            int(splitmix64(partition_keys.sum(keepdims=True).view(np.uint64))[0]) % span
        )
        bucket = (
            high_bits * np.uint64(self.n_buckets) >> np.uint64(32)
        ) // span * span + salt
        order = np.argsort(
            bucket.astype(np.min_scalar_type(self.n_buckets)), kind="stable"
        )
        bucket, (node, *rest) = bucket[order], postings.take(order)
        starts = run_starts(bucket)
        deltas = np.diff(node, prepend=0)
        deltas[starts] = node[starts]
        bounds = list(zip(starts.tolist(), [*starts[1:].tolist(), len(node)]))
        columns = [
            pa.array(
                [_to_byte_planes(values[start:end]) for start, end in bounds],
                pa.binary(),
            )
            for values in (deltas, *rest)
        ]
        buckets = pa.array(bucket[starts], pa.int32())
        return pa.record_batch([buckets, *columns], ["bucket", *_FIELD_DTYPES])

    def deliver(
        self, blocks_df: DataFrame, key_func: Callable[[Postings], np.ndarray]
    ) -> DataFrame:
        """Shuffle the blocks from :meth:`send` so that each partition holds one bucket.

        ``key_func`` must return the same partition keys that the postings were sent with.
        """

        def make_router(hop: int) -> Callable[[Batches], Batches]:
            def route_blocks(batches: Batches) -> Batches:
                postings = Postings.received(batches).by_node()
                yield self.send(postings, key_func(postings), hop)

            return releasing(route_blocks)

        for hop in range(1, len(self.spans)):
            shuffled_df = blocks_df.repartitionById(self.n_buckets, "bucket")
            blocks_df = shuffled_df.mapInArrow(make_router(hop), BLOCK_SCHEMA)
        return blocks_df.repartitionById(self.n_buckets, "bucket")


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Serialize values grouped by byte position, so constant bytes compress well in the shuffle."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_byte_planes(block: pa.Scalar, kind: type) -> np.ndarray:
    planes = np.frombuffer(block.as_buffer(), np.uint8).reshape(
        np.dtype(kind).itemsize, -1
    )
    return planes.T.ravel().view(kind)
