"""Iterative graph algorithms implemented with joins and aggregations.

No step collects a node's adjacency list, so hubs are handled like any other hot key. State is
checkpointed to shared storage between steps; losing an executor recomputes at most part of a step.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, count, expr, lit

from caremarts.operators.joins import lookup
from caremarts.operators.rows import union_batches, sum_by_key
from caremarts.sources.scratch import ScratchTable

_PRUNE_INTERVAL_HOPS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node ID in its connected ``component``.

    ``edges`` has the columns ``source`` and ``target``. The minimum node of each component is
    omitted from the result. The algorithm alternates large-star and small-star steps (Kiveris
    et al., 2014), so path lengths shrink by a constant factor in each pass.
    """
    ordered = edges.selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    current = ScratchTable(ordered.filter("high != low").distinct())
    while not _is_star_forest(current.rows):
        previous = current
        current = ScratchTable(_small_star(_large_star(current.rows)))
        previous.discard()
    return current.rows.toDF("node", "component")


def _find_min_neighbors(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the low endpoint of each edge with its own minimum lower neighbor, if any."""
    with_min_neighbor = lookup(edges, _find_min_neighbors(edges, "low"), ["low"])
    return with_min_neighbor.selectExpr(
        "high", "coalesce(lowest, low) AS low"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbors to the minimum among them."""
    with_min_neighbor = lookup(edges, _find_min_neighbors(edges, "high"), ["high"])
    return with_min_neighbor.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbor has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS is_inner")
    )
    return node_flags.filter("is_inner").isEmpty()


def compute_hop_distances(
    sources: DataFrame, memberships: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the minimum number of ``hops`` from ``sources`` to each reachable ``node``.

    Two nodes are adjacent if they share the same ``group_cols`` values in ``memberships``. The
    breadth-first search alternates between nodes and groups, so it never builds the pairs within
    a group. Visited groups are no longer needed and are pruned once they cover enough nodes.
    """
    row_count = count("*")
    node_count = approx_count_distinct("node")
    members, pruned_up_to = ScratchTable(memberships, nodes=node_count), 0
    levels = [ScratchTable(sources.select("node").distinct(), size=row_count)]

    def get_groups(nodes: DataFrame) -> DataFrame:
        return (
            lookup(members.rows, nodes, ["node"], "left_semi")
            .select(*group_cols)
            .distinct()
        )

    while levels[-1].metrics["size"]:
        prunable_levels = levels[pruned_up_to:-1]
        worth_pruning = (
            4 * sum(level.metrics["size"] for level in prunable_levels)
            > members.metrics["nodes"]
        )
        if worth_pruning and len(prunable_levels) >= _PRUNE_INTERVAL_HOPS:
            visited_groups = get_groups(
                union_batches(*(level.rows for level in prunable_levels))
            )
            remaining = ScratchTable(
                lookup(members.rows, visited_groups, group_cols, "left_anti"),
                nodes=node_count,
            )
            members.discard()
            members, pruned_up_to = remaining, len(levels) - 1
        neighbors = lookup(
            members.rows, get_groups(levels[-1].rows), group_cols, "left_semi"
        )
        # The graph is undirected, so any visited neighbor is in one of the last two levels.
        visited = union_batches(*(level.rows for level in levels[-2:]))
        frontier = (
            neighbors.select("node").distinct().join(visited, "node", "left_anti")
        )
        levels.append(ScratchTable(frontier, size=row_count))
    members.discard()
    return union_batches(
        *(level.rows.withColumn("hops", lit(hops)) for hops, level in enumerate(levels))
    )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    steps_per_pass: int = 6,
    max_passes: int = 100,
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score``, its stationary probability in a random walk.

    ``edges`` has ``source``, ``target`` and a positive ``weight``. With probability ``damping``
    the walk follows an edge; otherwise, or from a dangling node, it teleports to a random node.

    Teleportation is uniform, so scores are proportional to the solution of ``visits = 1 +
    damping * inflow``. If a step changes no node's visits by more than e, every node is within a
    relative error e of its limit. That bounds the relative error of each score by ``tolerance``.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = lookup(edges, out_weights, ["source"]).selectExpr(
        "source", "target", f"{damping!r}D * weight / total AS chance"
    )
    nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    # A zero-weight self-loop keeps each node in the result and exposes its previous visits.
    self_loops = nodes.selectExpr("node AS source", "node AS target", "0D AS chance")
    transition_matrix = ScratchTable(
        sum_by_key(transitions.union(self_loops), ["source", "target"], ["chance"])
    )

    visits = nodes.select(
        col("node").alias("source"), lit(1 / (1 - damping)).alias("visits")
    )
    state = None
    for _ in range(max_passes):
        for _ in range(steps_per_pass):
            visits = _propagate_visits(transition_matrix.rows, visits)
        previous = state
        state = ScratchTable(
            visits,
            nodes=count("*"),
            total=F.sum("visits"),
            loss=expr("sum(previous - visits)"),
            change=expr("max(abs(previous - visits))"),
        )
        if previous:
            previous.discard()
        metrics = state.metrics
        # Normalizing by the total can double the error.
        if not metrics["nodes"] or metrics["change"] <= tolerance / (2 + tolerance):
            transition_matrix.discard()
            score = col("visits") / lit(metrics["total"])
            return state.rows.select(col("source").alias("node"), score.alias("score"))
        # Rescaling to balance teleport inflow and outflow removes the slowest-decaying error term.
        scale = metrics["nodes"] / (metrics["nodes"] + metrics["loss"])
        visits = state.rows.withColumn("visits", 1 + (col("visits") - 1) * scale)
    raise RuntimeError(
        f"the ranking has not converged in {max_passes * steps_per_pass} steps"
    )


def _propagate_visits(transitions: DataFrame, visits: DataFrame) -> DataFrame:
    return (
        lookup(transitions, visits, ["source"], "inner")
        .groupBy("target")
        .agg(
            expr("1 + sum(visits * chance)"),
            expr("max(if(source = target, visits, NULL))"),
        )
        .toDF("source", "visits", "previous")
    )
