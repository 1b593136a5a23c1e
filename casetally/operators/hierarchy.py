"""Traversal and rollups for hierarchies of any depth, where each node has at most one parent.

Pointer jumping doubles the distance to each node's ancestor per iteration, so the iteration count
is logarithmic in the depth and no table has more than one row per node. Cycles are allowed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.operators.joins import sum_by_key, lookup, size_aware_lookup, stack
from casetally.workspace import checkpoint


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root`` and ``depth``; both are null in or below a cycle.

    ``edges`` has one ``(node, parent)`` row per node, with a null parent for roots.
    """
    paths = edges.selectExpr(
        "node",
        "coalesce(parent, node) AS above",
        "bigint(parent IS NOT NULL) AS depth",
        "parent IS NULL AS at_root",
    )
    node_count, depth_limit = paths.count(), 0
    while True:
        next_hops = paths.selectExpr(
            "node AS above", "struct(above, depth, at_root) AS next"
        )
        active = paths.filter("NOT at_root")
        advanced = size_aware_lookup(
            active, next_hops, node_count, ["above"], salt_by="node"
        ).selectExpr(
            "node", "next.above", "depth + next.depth AS depth", "next.at_root"
        )
        paths = checkpoint(
            paths.filter("at_root").unionByName(advanced).hint("rebalance")
        )
        depth_limit = 2 * depth_limit + 1
        # Depths are contiguous: if no node is at the limit, all unresolved nodes lead to a cycle.
        if paths.filter(f"at_root AND depth = {depth_limit}").isEmpty():
            return paths.selectExpr(
                "node",
                "IF(at_root, above, NULL) AS root",
                "IF(at_root, depth, NULL) AS depth",
            )


def sum_descendants(edges: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    """Sum ``amount_cols`` over the descendants of each parent ``node``.

    ``edges`` is as for :func:`find_roots`, plus each node's own ``amount_cols``. Every node counts
    once, so a node in a cycle gets the total of all other nodes in and below that cycle.
    """
    children = edges.filter("parent IS NOT NULL").selectExpr(
        "parent AS node", *amount_cols
    )
    nodes = edges.select(
        "node", F.col("parent").alias("above"), F.struct(*amount_cols).alias("own")
    )
    parents = checkpoint(sum_by_key(["node"], children).join(nodes, "node"))
    propagated = _propagate_to_ancestors(parents.drop("own"), amount_cols).join(
        parents.select("node", "own", F.struct(*amount_cols).alias("direct")), "node"
    )

    # Propagating around a cycle counts its nodes repeatedly, so recompute those totals.
    cycle_sums = sum_by_key(
        ["loop"], propagated.filter("above IS NOT NULL").select("loop", "direct.*")
    )
    cycle_lookup = cycle_sums.select("loop", F.struct(*amount_cols).alias("whole"))
    cycle_nodes = lookup(
        propagated.filter("in_loop"), cycle_lookup, ["loop"]
    ).selectExpr(
        "node",
        *(f"whole.{name} - coalesce(own.{name}, 0) AS {name}" for name in amount_cols),
    )
    return stack(
        propagated.filter("NOT in_loop").select("node", *amount_cols), cycle_nodes
    )


def _propagate_to_ancestors(
    parents: DataFrame, amount_cols: Sequence[str]
) -> DataFrame:
    """Repeatedly add each node's sums to its current ancestor, then double the jump distance.

    ``smallest`` is the minimum node ID visited so far. Iteration converges when no ``smallest``
    changes and the number of distinct ancestors stops shrinking. Nodes still referenced as an
    ancestor are then ``in_loop``, and their ``smallest`` is the cycle ID (``loop``) of the nodes
    that point to them.
    """
    state = parents.selectExpr("*", "node AS smallest", "node AS loop", "false AS seen")
    node_count, ancestor_count = parents.selectExpr(
        "count(*)", "count(DISTINCT above)"
    ).first()
    while ancestor_count:
        next_hops = state.selectExpr("node AS above", "struct(above, smallest) AS next")
        active = state.filter("above IS NOT NULL")
        advanced = size_aware_lookup(
            active, next_hops, node_count, ["above"], salt_by="node"
        ).selectExpr(
            "node",
            "next.above",
            "next.smallest AS loop",
            "least(smallest, next.smallest) AS smallest",
            "next.smallest < smallest AS changed",
        )
        contributions = active.selectExpr("above AS node", "true AS seen", *amount_cols)
        combined = stack(advanced, state.select("node", *amount_cols), contributions)
        state = checkpoint(
            combined.groupBy("node").agg(
                *(
                    F.max(name).alias(name)
                    for name in combined.drop("node", *amount_cols).columns
                ),
                *(F.sum(name).alias(name) for name in amount_cols),
            )
        )
        previous_count = ancestor_count
        ancestor_count, changes = state.selectExpr(
            "count(DISTINCT above)", "count_if(changed)"
        ).first()
        if ancestor_count == previous_count and not changes:
            break
    return state.withColumn("in_loop", F.expr("seen <=> true AND above IS NOT NULL"))
