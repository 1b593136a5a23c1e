"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering based on it.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008). With shingles
sorted rarest first, two similar sets must share a shingle in their short prefixes. Sets are joined
on those prefixes, candidate pairs are pruned by length, positional and suffix filters, and each
remaining pair is verified once.

Text is split into words on spaces and U+0009 to U+000D, with A-Z lowercased. A text with fewer than
``width`` words forms a single shingle. Null texts and texts without words never match.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.llm.batches import (
    Batches,
    list_array,
    lengths_to_offsets,
    parent_indices,
    releasing,
)
from casetally.llm.frames import column, stored, materialize_with_cleanup
from casetally.llm.shingles import SET_KEY, shingle_corpus
from casetally.operators.components import connected_components
from casetally.operators.joins import BROADCAST_ROWS, lookup

_SUFFIX_PARTS = 8
_TILE_ROWS = 1_000


def find_similar_pairs(
    docs: DataFrame,
    percent: int = 75,
    width: int = 5,
    key: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Find all pairs with at least ``percent`` similarity, collapsing exact duplicates first.

    Returns the membership of every row (``key``, and ``representative``: the smallest key with the
    same shingle set) and the similar pairs of representatives (``a``, ``b``, ``jaccard``). A group
    of n near duplicates can yield O(n^2) pairs; :func:`near_duplicate_classes` avoids that cost.
    """
    members, sets = shingle_corpus(docs, key, text, width, percent)
    representatives = stored(_select_representatives(members), "representatives")
    index = _build_prefix_index(sets, percent)
    posting_pairs = _tiled_join(index.filter("indexed"), index, ["shingle"])
    edges = _verify_pairs(
        _select_candidate_pairs(posting_pairs, percent), sets, percent
    )
    node_keys = sets.join(representatives, SET_KEY)
    for side in ("a", "b"):
        side_keys = node_keys.selectExpr(
            f"node AS {side}", f"representative AS {side}_key"
        )
        edges = lookup(edges, side_keys, [side], "inner")

    membership = _lookup_join(members, representatives, SET_KEY, "id", "left").select(
        F.col("id").alias(key),
        F.coalesce("representative", "id").alias("representative"),
    )
    endpoint_exprs = ("least(a_key, b_key) AS a", "greatest(a_key, b_key) AS b")
    return membership, edges.selectExpr(*endpoint_exprs, "jaccard")


def near_duplicate_classes(
    docs: DataFrame,
    percent: int = 75,
    width: int = 5,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``component_id`` (its cluster's smallest key).

    Each set is first verified against its *hub*, the candidate with the highest typicality. The
    prefix join then skips pairs already connected through a hub, so a large group of near
    duplicates takes linear work. The clusters are exactly the connected components of the full
    similarity graph.

    Duplicate rows are preserved. Rows are matched on text only, regardless of key, and null keys
    are ignored when taking the minimum. Other columns are ignored. Empty input gives empty output.
    """
    return materialize_with_cleanup(
        lambda: _cluster_near_duplicates(docs, percent, width, key, text),
        "near-duplicate-classes",
    )


def drop_near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    width: int = 5,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest key, with all its columns."""
    row_id = F.struct(
        column(key).alias("key"), F.xxhash64(column(text)).alias("digest")
    )
    rows = docs.select(
        row_id.alias("id"), column(text).alias("text"), F.struct("*").alias("row")
    )
    clusters = near_duplicate_classes(rows, percent, width, "id")
    canonical_ids = clusters.filter("id = component_id").select("id")
    return (
        rows.drop("text")
        .dropDuplicates(["id"])
        .join(canonical_ids, "id", "left_semi")
        .select("row.*")
    )


def _cluster_near_duplicates(
    docs: DataFrame, percent: int, width: int, key: str, text: str
) -> DataFrame:
    members, sets = shingle_corpus(docs, key, text, width, percent)
    index = _build_prefix_index(sets, percent)
    hub_pairs = stored(_verify_hub_links(index, sets, percent), "hub-links")
    remaining_edges = _verify_pairs(
        _find_remaining_candidates(index, hub_pairs, percent), sets, percent
    )
    edges = (
        hub_pairs.filter("linked")
        .select("a", "b")
        .union(remaining_edges.select("a", "b"))
    )

    nodes = sets.join(connected_components(edges), "node", "left")
    nodes = nodes.join(_select_representatives(members), SET_KEY, "right")
    component = F.coalesce("component", "node").alias("component")
    clustered_sets = stored(
        nodes.select(*SET_KEY, "representative", "n_rows", component), "classed-sets"
    )
    component_sets = clustered_sets.filter("component IS NOT NULL")
    min_keys = component_sets.groupBy("component").agg(
        F.min("representative").alias("smallest")
    )
    cluster_ids = lookup(component_sets, min_keys, ["component"], salt_by="fingerprint")
    exact_duplicate_sets = clustered_sets.filter("component IS NULL AND n_rows > 1")
    cluster_ids = cluster_ids.select(*SET_KEY, "smallest").union(
        exact_duplicate_sets.select(*SET_KEY, "representative")
    )
    return _lookup_join(
        members, stored(cluster_ids, "class-leaders"), SET_KEY, "id", "left"
    ).select(
        F.col("id").alias(key),
        F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("smallest", "id").alias("component_id"),
    )


def _select_representatives(members: DataFrame) -> DataFrame:
    grouped = members.filter("size > 0").groupBy(*SET_KEY)
    return grouped.agg(
        F.min("id").alias("representative"), F.count("*").alias("n_rows")
    )


def _lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a narrow, materialized lookup table: broadcast it if small, otherwise salt hot keys."""
    if table.count() <= BROADCAST_ROWS:
        return lookup(rows, F.broadcast(table), on, how)
    return lookup(rows, table, on, how, salt_by)


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index of the prefix shingles that could be a pair's first shared shingle.

    A shingle is pruned if all its postings have the same ``previous`` shingle. ``rest`` counts the
    shingles from this one onward, and ``suffix`` counts those after it per hash bucket. The smaller
    set of a pair only needs a shorter prefix, whose postings are flagged ``indexed``.
    """

    @releasing
    def explode_prefixes(batches: Batches) -> Batches:
        for batch in batches:
            shared = batch["shared"].flatten().to_numpy()
            offsets = lengths_to_offsets(batch["shared"].value_lengths().to_numpy())
            min_overlap = -(-percent * batch["size"].to_numpy().astype(np.int64) // 100)
            prefix_offsets = lengths_to_offsets(np.diff(offsets) - min_overlap + 1)
            row_idx = parent_indices(prefix_offsets)
            position = np.arange(len(row_idx)) - prefix_offsets[row_idx]
            flat_idx = offsets[row_idx] + position
            end = offsets[row_idx + 1]
            suffix = np.empty((len(flat_idx), _SUFFIX_PARTS), np.int32)
            buckets = shared.astype(np.uint8) % _SUFFIX_PARTS
            for bucket in range(_SUFFIX_PARTS):
                running_count = np.cumsum(buckets == bucket, dtype=np.int32)
                suffix[:, bucket] = running_count[end - 1] - running_count[flat_idx]
            sentinel = batch["fingerprint"].to_numpy()[row_idx]
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(row_idx)
                        for name in ("typicality", "node", "size")
                    },
                    "shingle": shared[flat_idx],
                    "previous": np.where(position > 0, shared[flat_idx - 1], sentinel),
                    "rest": (end - flat_idx).astype(np.int32),
                    "suffix": list_array(
                        suffix.ravel(), _SUFFIX_PARTS * np.arange(len(flat_idx) + 1)
                    ),
                }
            )

    postings = sets.mapInArrow(
        explode_prefixes,
        "typicality float, node long, size int, shingle long, previous long, rest int, "
        "suffix array<int>",
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.expr("min(previous) < max(previous) AS varied")
    )
    candidate_shingles = stored(
        shingle_stats.filter("varied").select("shingle"), "prefix-shingles"
    )
    index = _lookup_join(postings, candidate_shingles, ["shingle"], "node")
    is_indexed = F.expr(f"{100 + percent}L * rest >= {2 * percent}L * size")
    return stored(index.withColumn("indexed", is_indexed), "prefix-index")


def _passes_filters(percent: int) -> str:
    """Build the SQL predicate for the length, positional and suffix filters.

    Assumes postings ``x`` and ``y`` are for the first shingle that their sets share.
    """

    def meets_threshold(overlap: str) -> str:
        return f"{100 + percent}L * ({overlap}) >= {percent}L * x.size + {percent}L * y.size"

    length_filter = (
        f"100L * least(x.size, y.size) >= {percent}L * greatest(x.size, y.size)"
    )
    suffix_bound = " + ".join(
        f"least(x.suffix[{i}], y.suffix[{i}])" for i in range(_SUFFIX_PARTS)
    )
    return f"{length_filter} AND {meets_threshold('least(x.rest, y.rest)')} AND {meets_threshold(f'1 + {suffix_bound}')}"


def _select_candidate_pairs(posting_pairs: DataFrame, percent: int) -> DataFrame:
    pair_filter = "(x.size, x.node) < (y.size, y.node) AND x.previous <> y.previous"
    candidates = posting_pairs.filter(f"{pair_filter} AND {_passes_filters(percent)}")
    return stored(
        candidates.selectExpr("x.node AS a", "y.node AS b").distinct(),
        "candidate-pairs",
    )


def _verify_hub_links(index: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return at most one row per set ``a``, with its hub ``b`` and a ``linked`` match flag."""
    postings = index.select("shingle", F.struct("*").alias("x"))
    hubs = postings.groupBy("shingle").agg(F.max("x").alias("y"))
    candidates = lookup(postings, hubs, ["shingle"], "inner", salt_by="x")
    candidates = candidates.filter(f"x.node <> y.node AND {_passes_filters(percent)}")
    pairs = candidates.groupBy(F.col("x.node").alias("a")).agg(
        F.max("y").node.alias("b")
    )
    return _compared(stored(pairs, "hub-pairs"), sets, percent).select(
        "a", "b", "linked"
    )


def _find_remaining_candidates(
    index: DataFrame, hub_pairs: DataFrame, percent: int
) -> DataFrame:
    """Return the candidate pairs that are neither already verified nor in the same hub's star.

    For each shingle, the largest star is the ``home`` star. Its sets are joined only with sets from
    other stars, so pairs within it are never generated.
    """
    hub_assignments = hub_pairs.selectExpr("a AS node", "b AS hub", "linked")
    index = _lookup_join(index, hub_assignments, ["node"], "shingle", "left")
    index = index.withColumn("star", F.expr("IF(linked, hub, node)"))
    star_sizes = index.groupBy("shingle", "star").count().groupBy("shingle")
    largest_stars = star_sizes.agg(
        F.expr("max_by(star, (count, star)) AS home"), F.count("*").alias("stars")
    )
    largest_stars = stored(
        largest_stars.filter("stars > 1").drop("stars"), "home-stars"
    )
    index = _lookup_join(index, largest_stars, ["shingle"], "node")

    indexed_postings = index.filter("indexed").withColumn(
        "at_home", F.expr("star = home")
    )
    probe_flags = F.expr("explode(IF(star = home, array(false), array(false, true)))")
    posting_pairs = _tiled_join(
        indexed_postings,
        index.withColumn("at_home", probe_flags),
        ["shingle", "at_home"],
    )
    needs_verification = (
        "x.star <> y.star AND NOT (x.hub <=> y.node OR y.hub <=> x.node)"
    )
    return _select_candidate_pairs(posting_pairs.filter(needs_verification), percent)


def _tiled_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join postings ``x`` and ``y`` on ``keys``, splitting skewed keys into bounded-size tiles."""
    tagged_keys = left.selectExpr(*keys, "1 AS x", "0 AS y").union(
        right.selectExpr(*keys, "0", "1")
    )
    strip_counts = (
        F.ceil(F.sum(side) / _TILE_ROWS).alias(f"{side}_strips") for side in "xy"
    )
    skewed_keys = (
        tagged_keys.groupBy(*keys)
        .agg(*strip_counts)
        .filter("x_strips > 1 OR y_strips > 1")
    )
    skewed_keys = stored(skewed_keys, "long-lists")

    def assign_tiles(postings: DataFrame, this_side: str, other_side: str) -> DataFrame:
        rows = postings.select(*keys, F.struct("*").alias(this_side))
        rows = _lookup_join(rows, skewed_keys, keys, this_side, "left").fillna(
            1, ["x_strips", "y_strips"]
        )
        return rows.filter(f"{other_side}_strips > 0").selectExpr(
            *keys,
            this_side,
            f"pmod(xxhash64({this_side}.node), {this_side}_strips) AS {this_side}_strip",
            f"explode(sequence(0, {other_side}_strips - 1)) AS {other_side}_strip",
        )

    return assign_tiles(left, "x", "y").join(
        assign_tiles(right, "y", "x"), [*keys, "x_strip", "y_strip"]
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    return _compared(pairs, sets, percent).filter("linked")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compute the exact ``jaccard`` of sets ``a`` and ``b``, and flag matches as ``linked``."""
    for side, other_side in ("ab", "ba"):
        side_sets = sets.selectExpr(
            f"node AS {side}", f"size AS {side}_size", f"shared AS {side}_shared"
        )
        pairs = lookup(
            pairs, side_sets.hint("merge"), [side], "inner", salt_by=other_side
        )
    overlap = "explode(array(size(array_intersect(a_shared, b_shared)))) AS overlap"
    return pairs.selectExpr(
        "a", "b", "0L + a_size + b_size AS sizes", overlap
    ).selectExpr(
        "a",
        "b",
        "overlap / (sizes - overlap) AS jaccard",
        f"100L * overlap >= {percent} * (sizes - overlap) AS linked",
    )
