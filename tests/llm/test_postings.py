"""Tests that postings reach the correct bucket intact, with a bounded shuffle size per posting."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from casetally.llm.postings import Postings, HashRangePartitioner


def random_postings(n, per_node=500):
    values = np.random.default_rng(n).integers(-(2**63), 2**63, n)
    return Postings((7 << 33) + np.arange(n) // per_node, values, np.zeros(n, np.int32))


@pytest.mark.parametrize(
    "least_buckets, hops", [(1, 1), (4, 1), (5, 2), (16, 2), (50, 3)]
)
def test_routes_every_posting_to_its_bucket(monkeypatch, least_buckets, hops):
    monkeypatch.setattr("casetally.llm.postings._FAN_OUT", 4)
    partitioner = HashRangePartitioner(least_buckets)
    sources = [random_postings(n, 7) for n in range(0, 400, 9)]
    partitions = dict(enumerate(sources))
    for hop in range(hops):
        shuffled = defaultdict(list)
        for postings in partitions.values():
            blocks = partitioner.send(postings, postings.value, hop)
            assert blocks.num_rows <= 4
            for row_idx, bucket in enumerate(blocks["bucket"].to_pylist()):
                shuffled[bucket].append(blocks.slice(row_idx, 1))
        partitions = {
            bucket: Postings.received(blocks).by_node()
            for bucket, blocks in shuffled.items()
        }

    assert (
        len(partitioner.spans) == hops
        and len(partitions) == partitioner.n_buckets >= least_buckets
    )
    for bucket, postings in partitions.items():
        high_bits = [value % 2**64 >> 32 for value in postings.value.tolist()]
        assert {bits * partitioner.n_buckets >> 32 for bits in high_bits} == {bucket}
    received = Postings.joined(list(partitions.values()))
    sent = Postings.joined(sources)
    assert sorted(zip(*received)) == sorted(zip(*sent))


@pytest.mark.parametrize("least_buckets", [83, 490, 4_900, 160_000, 16_000_000])
def test_compressed_size_is_under_nine_bytes_per_posting_for_any_bucket_count(
    least_buckets,
):
    postings = random_postings(1_000_000)
    blocks = (
        HashRangePartitioner(least_buckets)
        .send(postings, postings.value)
        .drop_columns("bucket")
    )
    data = b"".join(part for block in blocks.to_pylist() for part in block.values())
    # Spark compresses shuffle data with LZ4 in 32 KiB blocks.
    compressed_size = sum(
        len(pa.compress(data[i : i + 2**15], "lz4")) for i in range(0, len(data), 2**15)
    )
    assert compressed_size < 9 * len(postings.node)
