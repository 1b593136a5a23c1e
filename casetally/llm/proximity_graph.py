"""Per-shard proximity graph index, built with greedy search and robust pruning.

See Subramanya et al., "DiskANN" (NeurIPS 2019). Queries use beam search, vectorised over batches.
Points are unit vectors, and the metric is cosine distance (one minus the inner product).
"""

from typing import NamedTuple

import numpy as np

from casetally.llm.batches import parent_indices, run_starts

NO_NODE = -1

_BATCH_SIZE = 256
_N_ENTRY_POINTS = 32
_EXPANDED_PER_STEP = 8
# Beam entries pack the distance bits, node id and expanded flag into an int64 that sorts by distance.
_EMPTY = np.iinfo(np.int64).max


class Graph(NamedTuple):
    """Out-edges per node, padded with :data:`NO_NODE`, and the search entry points."""

    edges: np.ndarray
    entries: np.ndarray


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> Graph:
    """Build the graph by inserting points in batches of increasing size.

    The points must be in random order. Unreachable nodes become entry points, so a search can
    reach every node.
    """
    edges = np.full((len(points), degree + degree // 2), NO_NODE, np.int32)
    n_inserted = 1
    while n_inserted < len(points):
        new_nodes = np.arange(
            n_inserted,
            min(n_inserted + min(1 + n_inserted // 8, _BATCH_SIZE), len(points)),
        )
        partial_graph = Graph(
            edges[:n_inserted], np.arange(min(n_inserted, _N_ENTRY_POINTS))
        )
        candidates = beam_search(points, partial_graph, points[new_nodes], beam_width)
        edges[new_nodes, :degree] = robust_prune(
            points, new_nodes, candidates, degree, alpha
        )
        _add_reverse_edges(points, edges, new_nodes, degree, alpha)
        n_inserted += len(new_nodes)
    return Graph(edges, _entries(edges))


def beam_search(
    points: np.ndarray, graph: Graph, queries: np.ndarray, width: int
) -> np.ndarray:
    """Return the ``width`` nearest nodes found per query, nearest first, padded with NO_NODE."""
    starts = range(0, len(queries), _BATCH_SIZE)
    return np.concatenate(
        [
            _search_batch(points, graph, queries[i : i + _BATCH_SIZE], width)
            for i in starts
        ]
    )


def find_min_beam_widths(
    points: np.ndarray,
    graph: Graph,
    queries: np.ndarray,
    targets: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the first beam width that finds the node for each (query, node) row of ``targets``.

    Widths start at ``width`` and grow by 50%. A beam as wide as the graph finds every node.
    """
    min_widths = np.zeros(len(targets), np.int64)
    while len(missing := np.flatnonzero(min_widths == 0)):
        query_ids, inverse = np.unique(targets[missing, 0], return_inverse=True)
        neighbours = beam_search(points, graph, queries[query_ids], width)
        min_widths[
            missing[(neighbours[inverse] == targets[missing, 1:]).any(axis=1)]
        ] = width
        width += (width + 1) // 2
    return min_widths


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` diverse out-edges for each node from its row of candidates.

    Candidates are visited nearest first. One is skipped if a selected neighbour is ``alpha`` times
    closer to it than the node is. A strict pass runs first so a dense cluster cannot take every edge.
    """
    rows = np.arange(len(nodes))[:, None]
    distance = 1 - np.einsum("bcd,bd->bc", points[candidates], points[nodes])
    distance[candidates == NO_NODE] = np.inf
    order = np.argsort(distance, axis=1, kind="stable")
    candidates = candidates[rows, order]
    distance = distance[rows, order]
    candidate_points = points[candidates]
    pairwise_dist = 1 - candidate_points @ candidate_points.transpose(0, 2, 1)

    selected = np.full((len(nodes), degree), NO_NODE, np.int32)
    n_selected = np.zeros(len(nodes), int)
    dist_to_selected = np.full_like(distance, np.inf)
    for factor in (1, alpha**2):
        for j in range(candidates.shape[1]):
            uncovered = factor * dist_to_selected[:, j] > distance[:, j]
            eligible = np.flatnonzero(uncovered & (n_selected < degree))
            selected[eligible, n_selected[eligible]] = candidates[eligible, j]
            n_selected[eligible] += 1
            distance[eligible, j] = np.inf
            dist_to_selected[eligible] = np.minimum(
                dist_to_selected[eligible], pairwise_dist[eligible, j]
            )
    return selected


def _search_batch(
    points: np.ndarray, graph: Graph, queries: np.ndarray, width: int
) -> np.ndarray:
    stride = len(graph.edges) + 1
    # Flattened (query, node) visited mask; the first column is reserved for NO_NODE.
    visited = np.zeros(len(queries) * stride, bool)
    visited[::stride] = True
    beams = np.full((len(queries), width), _EMPTY)
    active = np.arange(len(queries))
    frontier = np.broadcast_to(graph.entries, (len(queries), len(graph.entries)))
    while len(active):
        frontier = np.sort(frontier, axis=1)
        flat_indices = (active[:, None] * stride + 1 + frontier).ravel()
        unvisited = run_starts(flat_indices)
        unvisited = unvisited[~visited[flat_indices[unvisited]]]
        visited[flat_indices[unvisited]] = True
        nodes = frontier.ravel()[unvisited]
        query_ids = active[unvisited // frontier.shape[1]]
        distance = _distances(points, nodes, queries, query_ids)

        candidates = np.full(frontier.size, _EMPTY)
        candidates[unvisited] = (
            distance.view(np.int32).astype(np.int64) << 32 | nodes << 1
        )
        beam = np.sort(np.hstack([beams[active], candidates.reshape(frontier.shape)]))[
            :, :width
        ]
        unexpanded = beam & 1 == 0
        rank = unexpanded.cumsum(axis=1) - 1
        row, column = np.nonzero(unexpanded & (rank < _EXPANDED_PER_STEP))
        beam[row, column] |= 1
        beams[active] = beam

        shape = (len(active), _EXPANDED_PER_STEP, graph.edges.shape[1])
        frontier = np.full(shape, NO_NODE, np.int32)
        frontier[row, rank[row, column]] = graph.edges[
            _unpack_node_ids(beam[row, column])
        ]
        still_active = unexpanded.any(axis=1)
        active, frontier = (
            active[still_active],
            frontier.reshape(len(active), -1)[still_active],
        )
    return np.where(beams == _EMPTY, NO_NODE, _unpack_node_ids(beams))


def _distances(
    a: np.ndarray, a_rows: np.ndarray, b: np.ndarray, b_rows: np.ndarray
) -> np.ndarray:
    """Compute distances between paired rows, in chunks that fit in the CPU cache."""
    products = np.empty(len(a_rows), np.float32)
    chunk_size = 1 + 2**16 // a.shape[1]
    for start in range(0, len(a_rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "nd,nd->n", a.take(a_rows[chunk], 0), b.take(b_rows[chunk], 0)
        )
    return np.maximum(1 - products, 0)


def _unpack_node_ids(keys: np.ndarray) -> np.ndarray:
    return (keys & 0xFFFFFFFF) >> 1


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    """Add the reverse of each new edge, re-pruning nodes whose adjacency lists overflow."""
    row, column = np.nonzero(edges[new_nodes] != NO_NODE)
    order = np.argsort(edges[new_nodes[row], column], kind="stable")
    sources = edges[new_nodes[row], column][order]
    targets = new_nodes[row][order]
    offsets = np.append(run_starts(sources), len(sources))
    nodes = sources[offsets[:-1]]
    source_idx = parent_indices(offsets)
    capacity = edges.shape[1]

    old_degrees = (edges[nodes] != NO_NODE).sum(axis=1)
    new_degrees = old_degrees + np.diff(offsets)
    adjacency = np.full(
        (len(nodes), max(capacity, new_degrees.max())), NO_NODE, np.int32
    )
    adjacency[:, :capacity] = edges[nodes]
    adjacency[
        source_idx,
        old_degrees[source_idx] + np.arange(len(source_idx)) - offsets[source_idx],
    ] = targets

    overflowing = np.flatnonzero(new_degrees > capacity)
    overflowing = overflowing[np.argsort(new_degrees[overflowing], kind="stable")]
    for start in range(0, len(overflowing), _BATCH_SIZE):
        batch = overflowing[start : start + _BATCH_SIZE]
        selected = robust_prune(
            points,
            nodes[batch],
            adjacency[batch, : new_degrees[batch].max()],
            degree,
            alpha,
        )
        adjacency[batch, :degree], adjacency[batch, degree:] = selected, NO_NODE
    edges[nodes] = adjacency[:, :capacity]


def _entries(edges: np.ndarray) -> np.ndarray:
    entries, visited = [], np.zeros(len(edges), bool)
    while not visited.all():
        frontier = np.flatnonzero(~visited)[:_N_ENTRY_POINTS]
        entries.append(frontier)
        while len(frontier):
            visited[frontier] = True
            neighbours = np.unique(edges[frontier])
            frontier = neighbours[(neighbours != NO_NODE) & ~visited[neighbours]]
    return np.concatenate(entries)
