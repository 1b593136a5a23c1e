"""Partition vectors into shards by direction, so that each query searches only nearby shards.

Spherical k-means partitions the space into *cells*. The cells are ordered to keep similar ones
adjacent, then range-partitioned into equal-sized shards. A skewed cell, such as one holding many
duplicates of a vector, therefore spans as many shards as its size requires.

Centroids are fitted on a hash sample of at most :data:`SAMPLE_VALUES` components, then every row is
assigned to a cell and counted. Only vectors of the most common dimension are clustered; the rest
share a final cell. Rows must have an ``id``, a finite, non-zero ``vector`` and its ``dimension``.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casetally.llm.batches import (
    Batches,
    list_array,
    lengths_to_offsets,
    parent_indices,
)
from casetally.llm.frames import stored

SAMPLE_VALUES = 2**23

_CELLS_PER_SHARD = 16
_MAX_CELLS = 4_096
_SAMPLES_PER_CELL = 32
_MIN_SAMPLES_PER_CELL = 8
_LLOYD_ITERATIONS = 6
_POWER_ITERATIONS = 4
_BATCH_ROWS = 512


class RoutingTable(NamedTuple):
    """Each cell's centroid, row count (``sizes``) and shard range ``[first_shard, end_shard)``."""

    centres: np.ndarray
    sizes: np.ndarray
    first_shard: np.ndarray
    end_shard: np.ndarray

    def with_shards(
        self, queries: DataFrame, n_probes: int, min_rows: int
    ) -> DataFrame:
        """Add a ``shards`` column listing the shards of each query's ``n_probes`` nearest cells.

        If those cells hold fewer than ``min_rows`` rows, the next nearest cells are also probed.
        """

        def route_queries(vectors: np.ndarray) -> pa.Array:
            ranked = self._ranked_cells(vectors)
            preceding_rows = self.sizes[ranked].cumsum(axis=1) - self.sizes[ranked]
            probe_mask = (np.arange(ranked.shape[1]) < n_probes) | (
                preceding_rows < min_rows
            )
            query = np.nonzero(probe_mask)[0]
            cell = ranked[probe_mask]
            probe_offsets = lengths_to_offsets(
                self.end_shard[cell] - self.first_shard[cell]
            )
            probe = parent_indices(probe_offsets)
            shard = (
                self.first_shard[cell[probe]]
                + np.arange(len(probe))
                - probe_offsets[probe]
            )
            query_shard_keys = np.unique(query[probe] << 32 | shard)
            offsets = np.searchsorted(
                query_shard_keys >> 32, np.arange(len(vectors) + 1)
            )
            return list_array(query_shard_keys.astype(np.int32), offsets)

        return _with_batched_column(queries, "shards array<int>", route_queries)

    def probes_needed(self, query: np.ndarray, shards: np.ndarray) -> np.ndarray:
        """Return the minimum number of probes the query needs to reach each of ``shards``."""
        [ranked], shards = self._ranked_cells(query[None]), shards[:, None]
        in_range = (self.first_shard[ranked] <= shards) & (
            shards < self.end_shard[ranked]
        )
        return 1 + in_range.argmax(axis=1)

    def _ranked_cells(self, vectors: np.ndarray) -> np.ndarray:
        if vectors.shape[1] != self.centres.shape[1]:
            return np.full((len(vectors), 1), len(self.centres))
        return np.argsort(
            -(normalize_vectors(vectors) @ self.centres.T), axis=1, kind="stable"
        )


def assign_shards(df: DataFrame, n_shards: int) -> tuple[DataFrame, RoutingTable]:
    """Return ``df`` with a ``shard`` column, and the routing table. ``df`` must not be empty."""
    df = stored(df, "distinct-vectors")
    centroids = _fit_centroids(df, min(_CELLS_PER_SHARD * n_shards, _MAX_CELLS))
    clustered = _with_batched_column(
        df, "cell int", lambda vectors: pa.array(_nearest_cells(vectors, centroids))
    )
    clustered = stored(clustered, "located-vectors")

    cell_stats = (
        clustered.groupBy("cell").agg(F.count("*"), F.sum("dimension")).collect()
    )
    sizes, value_counts = np.zeros((2, len(centroids) + 1), np.int64)
    for cell, n_rows, n_values in cell_stats:
        sizes[cell], value_counts[cell] = n_rows, n_values
    offsets = lengths_to_offsets(value_counts)
    values_per_shard = math.ceil(offsets[-1] / n_shards)
    first_shard = offsets[:-1] // values_per_shard
    end_shard = np.where(
        sizes > 0, (offsets[1:] - 1) // values_per_shard + 1, first_shard
    )

    position = f"{_sql_array_literal(offsets)}[cell] + pmod(xxhash64(id), {_sql_array_literal(value_counts)}[cell])"
    sharded = clustered.selectExpr(
        "* EXCEPT (cell)", f"int(({position}) DIV {values_per_shard}) AS shard"
    )
    return sharded, RoutingTable(centroids, sizes, first_shard, end_shard)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return unit-length rows as float32, rescaling first to avoid overflow and underflow."""
    vectors = np.divide(
        vectors, np.abs(vectors).max(axis=1, keepdims=True), dtype=float
    )
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _fit_centroids(df: DataFrame, n_cells: int) -> np.ndarray:
    """Fit ``n_cells`` centroids, or fewer if the sample is too small."""
    dimension_counts = df.groupBy("dimension").count()
    dimension, n_rows = dimension_counts.orderBy(F.desc("count"), "dimension").first()
    sample_size = max(1, min(n_cells * _SAMPLES_PER_CELL, SAMPLE_VALUES // dimension))
    # Pre-filter to about twice the sample size so tasks don't each send a full sample to the limit.
    sample_key = F.pmod(F.xxhash64("id", "dimension"), F.lit(n_rows))
    candidates = df.filter(
        (F.col("dimension") == dimension) & (sample_key < 2 * sample_size + 64)
    )
    sample = (
        candidates.orderBy(sample_key, "id")
        .limit(sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    points = normalize_vectors(sample.flatten().to_numpy().reshape(-1, dimension))

    centroids = np.array(
        _initial_centroids(
            points, max(1, min(n_cells, len(points) // _MIN_SAMPLES_PER_CELL))
        )
    )
    for _ in range(_LLOYD_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_cells(points, centroids), points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _initial_centroids(points: np.ndarray, n_cells: int) -> list[np.ndarray]:
    """Return the most central point of each of ``n_cells`` equal-sized partitions.

    Points are partitioned by splitting recursively along their principal axis.
    """
    mean = points.mean(axis=0)
    if n_cells == 1:
        return [points[np.argmax(points @ mean)].copy()]
    axis = points[np.argmin(points @ mean)] - mean
    for _ in range(_POWER_ITERATIONS):
        axis = (points @ axis - mean @ axis) @ points
        axis /= np.linalg.norm(axis) or 1
    order = np.argsort(points @ axis, kind="stable")
    half = n_cells // 2
    low, high = np.split(order, [len(points) * half // n_cells])
    return _initial_centroids(points[low], half) + _initial_centroids(
        points[high], n_cells - half
    )


def _nearest_cells(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    cells = np.full(len(vectors), len(centroids), np.int32)
    if vectors.shape[1] == centroids.shape[1]:
        for start in range(0, len(vectors), _BATCH_ROWS):
            batch = slice(start, start + _BATCH_ROWS)
            cells[batch] = np.argmax(
                normalize_vectors(vectors[batch]) @ centroids.T, axis=1
            )
    return cells


def _with_batched_column(
    df: DataFrame, field_ddl: str, batch_fn: Callable[[np.ndarray], pa.Array]
) -> DataFrame:
    """Add a column by applying ``batch_fn`` to bounded batches of same-dimension vectors."""
    [output_field] = StructType.fromDDL(field_ddl)

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            dimensions = batch["dimension"].to_numpy()
            for dimension in np.unique(dimensions):
                group = batch.filter(dimensions == dimension)
                for start in range(0, len(group), _BATCH_ROWS):
                    chunk = group.slice(start, _BATCH_ROWS)
                    vectors = (
                        chunk["vector"].flatten().to_numpy().reshape(-1, dimension)
                    )
                    yield chunk.append_column(output_field.name, batch_fn(vectors))

    return df.mapInArrow(process_batches, StructType([*df.schema, output_field]))


def _sql_array_literal(numbers: np.ndarray) -> str:
    return f"array({', '.join(f'{number}L' for number in numbers)})"
