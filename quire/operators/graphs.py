"""Shortest paths and connected components over an edge list of ``node`` and ``target`` ids.

Every iteration is staged to truncate lineage, so losing an executor costs at most one iteration.
High-degree nodes are reduced by aggregation and only joined to tables with one row per node.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.columns import union_by_name
from quire.operators.joins import lookup, join_on_keys, anti_join
from quire.sources.scratch import delete_staged, stage

# Pointer jumps per iteration. They reuse one shuffle of the path table and quadruple path length.
_POINTER_JUMPS = 3
# After this many iterations the search starts path doubling, subject to a limit of rows per edge.
_SHALLOW_PASSES = 4
_MAX_PATHS_PER_EDGE = 8


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Follow each node's single outgoing pointer to its root, an id with no outgoing pointer.

    Returns ``node``, ``root`` and ``depth``; the last two are null if the path leads to a cycle.
    Uses pointer jumping, so the number of iterations is logarithmic in the depth.
    """
    paths = pointers.selectExpr("node", "target AS root", "1L AS depth", "true AS open")
    resolved: list[DataFrame] = []
    previous_count = None
    while True:
        next_hops = union_by_name([paths, *resolved]).selectExpr(
            "node AS root", "struct(root, depth, open) AS onward"
        )
        for _ in range(_POINTER_JUMPS):
            paths = lookup(paths, next_hops, ["root"]).selectExpr(
                "node",
                "coalesce(onward.root, root) AS root",
                "depth + coalesce(onward.depth, 0) AS depth",
                "coalesce(onward.open, false) AS open",
            )
        extended = stage(paths)
        resolved.append(extended.filter("NOT open"))
        paths = extended.filter("open")
        unresolved_count = paths.count()
        # Each iteration resolves the shortest acyclic path, so no progress means the rest cycle.
        if unresolved_count in (0, previous_count):
            return union_by_name([*resolved, paths.select("node")]).drop("open")
        previous_count = unresolved_count


def _extend_routes(paths: DataFrame, routes: DataFrame) -> DataFrame:
    """Build new routes to a source by prepending paths to known routes."""
    return join_on_keys(
        paths, routes.selectExpr("node AS root", "route"), ["root"]
    ).selectExpr(
        "node",
        "struct(route.distance + depth AS distance, route.source AS source) AS route",
    )


def _double_paths(paths: DataFrame, limit: int) -> DataFrame:
    """Self-join consecutive paths, or return ``paths`` if the join would exceed ``limit`` rows."""
    next_hops = paths.selectExpr("node AS root", "root AS further", "depth AS more")
    (row_count,) = (
        join_on_keys(paths, next_hops.groupBy("root").count(), ["root"])
        .agg(F.sum("count"))
        .first()
    )
    if (row_count or 0) > limit:
        return paths
    joined = join_on_keys(paths, next_hops, ["root"]).groupBy(
        "node", F.col("further").alias("root")
    )
    return stage(joined.agg(F.expr("min(depth + more) AS depth")))


def find_nearest_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its ``distance`` for each node that can reach a source.

    ``sources`` has one ``node`` per row. Ties go to the smallest source id. Chains of nodes with
    out-degree 1 are contracted first, so the search only visits branching nodes. Deep searches
    switch to path doubling for as long as the number of paths stays within the limit.
    """
    edges = edges.filter("node != target").select("node", "target").distinct()
    edges = anti_join(edges, sources, ["node"])
    edges = stage(
        lookup(edges, edges.groupBy("node").agg(F.count("*").alias("ways")), ["node"])
    )

    chains = resolve_roots(edges.filter("ways = 1")).filter("root IS NOT NULL")
    branch_edges = lookup(
        edges.filter("ways > 1"), chains.withColumnRenamed("node", "target"), ["target"]
    )
    paths = stage(
        branch_edges.selectExpr(
            "node", "nvl(root, target) AS root", "1 + nvl(depth, 0) AS depth"
        )
    )

    best_routes = sources.selectExpr(
        "node", "struct(0L AS distance, node AS source) AS route"
    )
    previous = None
    for iteration in itertools.count(1):
        candidates = union_by_name(
            [
                best_routes.selectExpr("*", "route AS known"),
                _extend_routes(paths, best_routes),
            ]
        )
        improved = F.expr("min(route) IS DISTINCT FROM min(known) AS improved")
        merged = stage(
            candidates.groupBy("node").agg(F.min("route").alias("route"), improved)
        )
        if previous is not None:
            delete_staged(previous)
        previous = merged
        best_routes = merged.drop("improved")
        if merged.filter("improved").isEmpty():
            break
        if iteration >= _SHALLOW_PASSES:
            paths = _double_paths(paths, limit=_MAX_PATHS_PER_EDGE * edges.count())
    return best_routes.unionByName(_extend_routes(chains, best_routes)).select(
        "node", "route.*"
    )


def _contract_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Assign a shared ``label`` to each group of nearby nodes for graph contraction.

    Every node points to the neighbour with the smallest hash. These pointers form shallow trees
    rooted in a 2-cycle, whose smaller id labels all nodes that reach it within the jump limit.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, node, target, target, node) AS (node, target)"
    )
    pointers = symmetric_edges.groupBy("node").agg(
        F.min(F.struct(F.xxhash64(F.lit(seed), "target"), "target"))["target"].alias(
            "target"
        )
    )
    next_hops = pointers.selectExpr("node AS target", "target AS onward")
    walks = pointers
    for _ in range(_POINTER_JUMPS):
        walks = lookup(walks, next_hops, ["target"]).selectExpr(
            "node", "onward AS target", "least(target, onward) AS label"
        )
    return walks.select("node", "label")


def _to_undirected_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = F.least(src_col, dst_col).alias("node"), F.greatest(
        src_col, dst_col
    ).alias("target")
    return edges.select(*endpoints).filter("node != target").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` (its smallest id) and component ``size`` of each non-isolated node.

    Edge direction and self-loops are ignored. Each iteration contracts the graph by merging
    neighbours, so the iteration count is logarithmic and the total work is linear in the edges.
    """
    edges = stage(_to_undirected_edges(edges, "node", "target"))
    levels = []
    for seed in itertools.count():
        labels = stage(_contract_neighbours(edges, seed))
        levels.append(labels)
        target_labels = labels.selectExpr("node AS target", "label AS target_label")
        relabelled = lookup(lookup(edges, labels, ["node"]), target_labels, ["target"])
        previous_edges = edges
        edges = stage(_to_undirected_edges(relabelled, "label", "target_label"))
        delete_staged(previous_edges)
        if edges.isEmpty():
            break

    final_labels = levels.pop()
    for labels in reversed(levels):
        label_mapping = final_labels.selectExpr("node AS label", "label AS later")
        final_labels = lookup(labels, label_mapping, ["label"]).selectExpr(
            "node", "coalesce(later, label) AS label"
        )
    final_labels = stage(final_labels)
    components = final_labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(final_labels, components, ["label"]).drop("label")
