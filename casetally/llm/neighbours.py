"""Approximate nearest neighbour search by maximum inner product, over a sharded graph index.

Rows are partitioned by vector direction into shards of equal, bounded size
(:mod:`casetally.llm.routing`). Query blocks are routed to nearby shards, and the candidates are
scored exactly. Each task emits only its local top k, which Spark merges into a global top k per
query. Single-precision vectors are stored and shuffled in single precision.

The cost of searching a shard depends far more on beam width than on shard size, so shards are as
large as a task can hold. Use :func:`tune_probes` to measure how many probes the data needs, and
:func:`tune_beam_width` to measure the beam width.

A row is skipped if its id is null, or its vector is null, all zero, or has a null or non-finite
component. Rows are deduplicated by id, keeping the smallest vector. Only vectors of equal dimension
are compared. Other columns are ignored. Empty input gives empty output.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetally.llm.batches import (
    Batches,
    list_array,
    lengths_to_offsets,
    parent_indices,
    run_starts,
)
from casetally.llm.frames import column, stored, materialize_with_cleanup
from casetally.llm.proximity_graph import (
    NO_NODE,
    Graph,
    beam_search,
    build_graph,
    find_min_beam_widths,
)
from casetally.llm.routing import RoutingTable, assign_shards, normalize_vectors
from casetally.operators.joins import broadcast_if_small

_QUERY_BATCH_SIZE = 256
_SMALL_SHARD_VALUES = 2**20
_BLOCK_VALUES = 2**22
_GRAPH_KEY = ("shard", "dimension", "band")

# Takes a graph and its vectors; returns a function that gives a row of candidate nodes per query.
CandidateGenerator = Callable[[Graph, np.ndarray], Callable[[np.ndarray], np.ndarray]]


class GraphIndex(NamedTuple):
    """A sharded graph index.

    ``nodes`` has one materialized row per distinct vector in a shard, with all its ``ids``.
    ``routes`` is ``None`` when there is only one shard.
    """

    nodes: DataFrame
    n_shards: int
    routes: RoutingTable | None = None


def build_index(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    shard_values: int = 2**23,
    degree: int = 32,
    beam: int = 64,
    relax: float = 1.2,
) -> GraphIndex:
    """Build a graph index with about ``shard_values`` vector components per shard.

    If that would leave cores idle, shards are made smaller, down to about a million components.

    Adding one dimension reduces inner product search to distance search. This works best for
    vectors with similar norms, so each shard has one graph per dimension and log2 norm band.
    """

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        unique_vectors, node = np.unique(
            _to_matrix(shard["vector"]), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(unique_vectors))
        unique_vectors, node, ids = (
            unique_vectors[permutation],
            np.argsort(permutation)[node],
            shard["id"].to_numpy(),
        )
        graph = build_graph(
            _project_to_unit_sphere(unique_vectors), degree, beam, relax
        )
        node_ids = np.arange(len(unique_vectors), dtype=np.int32)
        columns = {
            **{name: shard[name][: len(unique_vectors)] for name in _GRAPH_KEY},
            "node": node_ids,
            "ids": list_array(
                ids[np.lexsort((ids, node))], lengths_to_offsets(np.bincount(node))
            ),
            "vector": _to_list_array(unique_vectors),
            "edges": _to_list_array(graph.edges),
            "is_entry": np.isin(node_ids, graph.entries),
        }
        return pa.table(columns)

    def build_graphs() -> DataFrame:
        nonlocal routes
        rows = _deduplicate_vectors(valid_vectors)
        if n_shards > 1:
            rows, routes = assign_shards(rows, n_shards)
        else:
            rows = rows.withColumn("shard", F.lit(0))
        norm_expr = "aggregate(vector, 0D, (length, x) -> hypot(length, x))"
        rows = rows.selectExpr("*", f"floor(log2({norm_expr}) + 0.5) AS band")
        schema = (
            "shard int, dimension int, band long, node int, ids array<long>, "
            f"vector {dict(rows.dtypes)['vector']}, edges array<int>, is_entry boolean"
        )
        grouped = rows.repartitionById(n_shards, "shard").groupBy(*_GRAPH_KEY)
        return grouped.applyInArrow(build_shard_graph, schema)

    valid_vectors, routes = _filter_valid_vectors(vectors, key, vector), None
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_values = valid_vectors.agg(F.sum(F.size("vector"))).first()[0] or 1
    n_shards = math.ceil(
        max(n_values / shard_values, min(cores, n_values / _SMALL_SHARD_VALUES))
    )
    nodes = materialize_with_cleanup(build_graphs, "graph-index")
    return GraphIndex(nodes, n_shards, routes)


def search(
    index: GraphIndex,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    beam: int = 192,
    block_values: int = _BLOCK_VALUES,
    shards_per_task: int = 1,
    probes: int | None = None,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query, excluding its own id.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the inner product of the
    original vectors in double precision. Ties go to the smaller id. If there are fewer than ``k``
    candidates, all are returned. Queries are shuffled in blocks of about ``block_values``
    components, once per ``shards_per_task`` shards (fewer shards if cores would otherwise be idle).

    Each query is routed to the shards of its ``probes`` nearest cells, plus further cells until it
    has ``k`` candidates. If ``probes`` is ``None``, all shards are searched.
    """

    def make_beam_searcher(graph: Graph, vectors: np.ndarray):
        points = _project_to_unit_sphere(vectors)
        return lambda query_vectors: beam_search(
            points, graph, _normalize_queries(query_vectors), max(beam, k + 1)
        )

    routed_queries = _route_queries(
        index, _filter_valid_vectors(queries, key, vector), probes, k
    )
    return _search_shards(
        index, routed_queries, k, make_beam_searcher, block_values, shards_per_task
    )


def tune_probes(
    index: GraphIndex,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    target_recall: float = 0.99,
    sampled_queries: int = 128,
) -> int:
    """Estimate the ``probes`` that :func:`search` needs to reach ``target_recall`` at ``k``.

    Measured on a query sample as in :func:`tune_beam_width`; the recall losses of the two add up.
    Clustered vectors need few probes; uniformly spread ones need so many that few shards are pruned.
    """
    if index.routes is None:
        return 1
    query_sample = _sample_queries(queries, key, vector, sampled_queries)
    shard, _, _, query_idx, _ = _find_exact_neighbours(index, query_sample, k).T
    probe_counts = []
    for i, query in enumerate(query_sample["vector"].to_pylist()):
        probe_counts.extend(
            index.routes.probes_needed(np.array(query), shard[query_idx == i])
        )
    return int(np.quantile(probe_counts or [1], target_recall, method="higher"))


def tune_beam_width(
    index: GraphIndex,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    target_recall: float = 0.95,
    sampled_queries: int = 128,
    least: int = 48,
) -> int:
    """Estimate the smallest :func:`search` beam width >= ``least`` that reaches ``target_recall``.

    Samples up to ``sampled_queries`` queries by id hash and finds their exact ``k`` nearest nodes
    with a full index scan. Only the graphs containing those nodes are then searched, with
    increasing beam widths. Duplicate vectors within a shard count once. Returns ``least`` if there
    are no neighbours to find.
    """
    query_sample = _sample_queries(queries, key, vector, sampled_queries)
    ground_truth = _find_exact_neighbours(index, query_sample, k)

    def measure_beam_widths(graph_key: tuple, nodes: pa.Table) -> pa.Table:
        in_graph = (ground_truth[:, :3] == [part.as_py() for part in graph_key]).all(
            axis=1
        )
        if not in_graph.any():
            return pa.table({"beam": np.zeros(0, np.int64)})
        query_indices, local_idx = np.unique(
            ground_truth[in_graph, 3], return_inverse=True
        )
        nodes = nodes.sort_by("node")
        targets = np.c_[local_idx, ground_truth[in_graph, 4]]
        points = _project_to_unit_sphere(_to_matrix(nodes["vector"]))
        unit_queries = _normalize_queries(
            _to_matrix(query_sample["vector"].take(query_indices))
        )
        return pa.table(
            {
                "beam": find_min_beam_widths(
                    points, _load_graph(nodes), unit_queries, targets, least
                )
            }
        )

    shard_nodes = index.nodes.filter(
        F.col("shard").isin(np.unique(ground_truth[:, 0]).tolist())
    )
    beam_widths = (
        shard_nodes.groupBy(*_GRAPH_KEY)
        .applyInArrow(measure_beam_widths, "beam long")
        .collect()
    )
    return int(np.quantile(beam_widths or [least], target_recall, method="higher"))


def compute_recall(
    index: GraphIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
) -> float:
    """Return recall@k of ``results`` against brute-force search, or 1 if there are no neighbours."""

    def make_brute_force_searcher(_: Graph, vectors: np.ndarray):
        return lambda query_vectors: np.array(
            [_top_n_indices(vectors @ query, 2 * k + 2) for query in query_vectors]
        )

    routed_queries = _route_queries(
        index, _filter_valid_vectors(queries, key, vector), None, k
    )
    ground_truth = _search_shards(
        index,
        routed_queries,
        k,
        make_brute_force_searcher,
        _BLOCK_VALUES,
        shards_per_task=1,
    )
    join_keys = ["query_id", "vec_id"]
    hits = ground_truth.join(
        results.selectExpr(*join_keys, "1 AS hit"), join_keys, "left"
    )
    return hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]


def _find_exact_neighbours(index: GraphIndex, queries: pa.Table, k: int) -> np.ndarray:
    """Return each query's exact ``k`` nearest nodes as rows of graph key, query index and node."""
    dimensions = queries["vector"].combine_chunks().value_lengths().to_numpy()

    def scan(batches: Batches) -> Batches:
        for batch in batches:
            for dimension in np.intersect1d(batch["dimension"], dimensions):
                nodes = pa.table(batch).filter(
                    batch["dimension"].to_numpy() == dimension
                )
                query_indices = np.flatnonzero(dimensions == dimension)
                query_batch = queries.take(query_indices)
                scores = (
                    _to_matrix(query_batch["vector"]).astype(float)
                    @ _to_matrix(nodes["vector"]).T
                )
                top_indices = _top_n_indices(scores, k + 1)
                query_idx = np.arange(len(top_indices)).repeat(top_indices.shape[1])
                row_idx = top_indices.ravel()
                hits = nodes.select([*_GRAPH_KEY, "node"]).take(row_idx)
                hits = hits.append_column("query", [query_indices[query_idx]])
                hits = hits.append_column("score", [scores[query_idx, row_idx]])
                not_self = (
                    nodes["id"].to_numpy()[row_idx]
                    != query_batch["id"].to_numpy()[query_idx]
                )
                yield from hits.filter(not_self).to_batches()

    nodes = index.nodes.selectExpr(*_GRAPH_KEY, "node", "ids[0] AS id", "vector")
    schema = "shard int, dimension int, band long, node int, query long, score double"
    rank_window = Window.partitionBy("query").orderBy(
        F.desc("score"), *_GRAPH_KEY, "node"
    )
    ranked = nodes.mapInArrow(scan, schema).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    ground_truth = (
        ranked.filter(ranked.rank <= k).select(*_GRAPH_KEY, "query", "node").collect()
    )
    return np.array(ground_truth, np.int64).reshape(-1, 5)


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    rows = df.select(
        column(key).cast("long").alias("id"), column(vector).alias("vector")
    )
    if dict(rows.dtypes)["vector"] != "array<float>":
        rows = rows.withColumn("vector", rows.vector.cast("array<double>"))
    is_valid = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    )
    return rows.filter(f"id IS NOT NULL AND {is_valid}")


def _sample_queries(queries: DataFrame, key: str, vector: str, size: int) -> pa.Table:
    return (
        _filter_valid_vectors(queries, key, vector)
        .orderBy(F.xxhash64("id"), "vector")
        .limit(size)
        .toArrow()
    )


def _deduplicate_vectors(valid_vectors: DataFrame) -> DataFrame:
    rows = valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))
    return rows.withColumn("dimension", F.size("vector"))


def _route_queries(
    index: GraphIndex, valid_queries: DataFrame, probes: int | None, k: int
) -> DataFrame:
    """Deduplicate the queries and add the ``shards`` to search for each."""
    if probes is None or index.routes is None:
        rows = stored(_deduplicate_vectors(valid_queries), "queries")
        return rows.withColumn("shards", F.expr(f"sequence(0, {index.n_shards - 1})"))
    return stored(
        index.routes.with_shards(_deduplicate_vectors(valid_queries), probes, k + 1),
        "routed-queries",
    )


def _search_shards(
    index: GraphIndex,
    routed_queries: DataFrame,
    k: int,
    candidate_generator: CandidateGenerator,
    block_values: int,
    shards_per_task: int,
) -> DataFrame:
    """Search the shards and return the top ``k`` hits per query.

    Adjacent shards form a *bundle*, which is replicated once per query block routed to it.
    """

    def search_tile(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        top_hits = _top_k_hits(np.zeros(0, int), np.zeros(0, int), np.zeros(0), k)
        if nodes.num_rows and query_block.num_rows:
            shard, band, node = (
                nodes[name].to_numpy() for name in ("shard", "band", "node")
            )
            order = np.lexsort((node, band, shard))
            for graph_rows in np.split(
                order, run_starts(shard[order], band[order])[1:]
            ):
                hits = _search_graph(
                    nodes.take(graph_rows), query_block, k, candidate_generator
                )
                top_hits = _top_k_hits(
                    *map(np.asarray, pa.concat_tables([top_hits, *hits]).columns), k
                )
        return top_hits

    cores = routed_queries.sparkSession.sparkContext.defaultParallelism
    n_bundles = min(
        max(math.ceil(index.n_shards / shards_per_task), cores), index.n_shards
    )
    bundle_expr = f"shard * {n_bundles}L DIV {index.n_shards}"
    explode_expr = (
        f"explode(array_distinct(transform(shards, shard -> {bundle_expr}))) AS bundle"
    )
    bundle_queries = routed_queries.selectExpr("* EXCEPT (shards)", explode_expr)
    block_counts = bundle_queries.groupBy("bundle").agg(
        F.ceil(F.sum("dimension") / block_values).alias("blocks")
    )

    def group_by_tile(rows: DataFrame, block_expr: str):
        with_counts = rows.join(broadcast_if_small(block_counts, n_bundles), "bundle")
        with_block = with_counts.withColumn("block", F.expr(block_expr))
        tile_expr = f"block * {n_bundles} + bundle AS tile"
        tiled = with_block.selectExpr(tile_expr, "* EXCEPT (bundle, block, blocks)")
        return tiled.toDF(*tiled.columns).groupBy("tile", "dimension")

    node_groups = group_by_tile(
        index.nodes.withColumn("bundle", F.expr(bundle_expr)),
        "explode(sequence(1, blocks))",
    )
    query_groups = group_by_tile(bundle_queries, "1 + pmod(xxhash64(id), blocks)")
    schema = "query_id long, vec_id long, score double"
    hits = node_groups.cogroup(query_groups).applyInArrow(search_tile, schema)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _search_graph(
    nodes: pa.Table,
    query_block: pa.Table,
    k: int,
    candidate_generator: CandidateGenerator,
) -> list[pa.Table]:
    vectors = _to_matrix(nodes["vector"]).astype(float)
    id_lists = nodes["ids"].combine_chunks()
    ids = id_lists.flatten().to_numpy()
    id_offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
    find_candidates = candidate_generator(_load_graph(nodes), vectors)
    components = vectors.T.copy()
    results = []
    for start in range(0, query_block.num_rows, _QUERY_BATCH_SIZE):
        query_batch = query_block[start : start + _QUERY_BATCH_SIZE]
        query_vectors, batch_ids = (
            _to_matrix(query_batch["vector"]).astype(float),
            query_batch["id"].to_numpy(),
        )
        candidates = find_candidates(query_vectors)
        # Sum in component order so that floating-point scores do not depend on batching.
        scores = sum(
            values[candidates] * query_vectors[:, [i]]
            for i, values in enumerate(components)
        )

        query_idx, candidate_idx = np.nonzero(candidates != NO_NODE)
        node = candidates[query_idx, candidate_idx]
        hit_offsets = lengths_to_offsets(np.minimum(np.diff(id_offsets)[node], k + 1))
        hit_idx = parent_indices(hit_offsets)
        vec_id = ids[
            id_offsets[node][hit_idx] + np.arange(len(hit_idx)) - hit_offsets[hit_idx]
        ]
        query_id = batch_ids[query_idx[hit_idx]]
        score = scores[query_idx, candidate_idx][hit_idx]
        not_self = vec_id != query_id
        results.append(
            _top_k_hits(query_id[not_self], vec_id[not_self], score[not_self], k)
        )
    return results


def _top_k_hits(
    query_id: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int
) -> pa.Table:
    order = np.lexsort((vec_id, -score, query_id))
    top_indices = order[
        np.arange(len(order)) - np.searchsorted(query_id[order], query_id[order]) < k
    ]
    return pa.table(
        {
            "query_id": query_id[top_indices],
            "vec_id": vec_id[top_indices],
            "score": score[top_indices],
        }
    )


def _top_n_indices(scores: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the ``n`` largest scores in each row, unsorted."""
    return np.argpartition(-scores, min(n, scores.shape[-1]) - 1)[..., :n].copy()


def _load_graph(nodes: pa.Table) -> Graph:
    return Graph(
        _to_matrix(nodes["edges"]), np.flatnonzero(nodes["is_entry"].to_numpy())
    )


def _project_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Scale all vectors by the same factor and append a component that gives each unit norm."""
    vectors = np.divide(vectors, np.abs(vectors).max(), dtype=float)
    squared_norms = np.einsum("nd,nd->n", vectors, vectors)
    augmented = np.hstack(
        [vectors, np.sqrt(squared_norms.max() - squared_norms)[:, None]],
        dtype=np.float32,
    )
    augmented /= np.sqrt(squared_norms.max())
    return augmented


def _normalize_queries(query_vectors: np.ndarray) -> np.ndarray:
    """L2-normalize queries and zero-pad the component added by :func:`_project_to_unit_sphere`."""
    return np.pad(normalize_vectors(query_vectors), ((0, 0), (0, 1)))


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))
