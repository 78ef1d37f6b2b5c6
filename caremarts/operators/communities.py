"""Community detection by weighted label propagation (Raghavan et al., 2007).

Each node repeatedly adopts the community with the highest weighted vote among its neighbors. The
update rule is local, so it finds small communities in a graph of any size, whereas modularity
maximization would merge them. Updates are synchronous, and a random fraction of nodes skips each
step to prevent oscillation.

Larger graphs need more steps, but few labels change in the later ones. Each node therefore tracks
its community's vote margin (``lead``) and is recomputed only once enough neighbors have changed
labels to exhaust that margin. The result is the same as recomputing every node in every step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr, max_by, struct, when

from caremarts.functions.draws import keyed_hash, keyed_uniform
from caremarts.operators.joins import lookup
from caremarts.operators.rows import sum_by_key
from caremarts.session import defaulting_to
from caremarts.sources.scratch import ScratchTable, cleans_up, materialize

_UPDATE_FRACTION = 0.8
_STEPS_PER_PASS = 4

# Incremental updates pay off from this many vote edges, once under this fraction of labels changes.
_MANY_BALLOTS = 500_000
_INCREMENTAL_THRESHOLD = 0.1
_MAX_BROADCAST_NODES = 200_000

# Use a shuffled hash join if all label partitions are small, to avoid sorting the votes each step.
_HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each weighted edge in both directions."""
    both_directions = "stack(2, source, target, target, source) AS (source, target)"
    return edges.selectExpr(both_directions, "weight")


def with_communities(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``source_community`` and ``target_community`` of each edge."""
    for endpoint in ("source", "target"):
        endpoint_labels = labels.selectExpr(
            f"node AS {endpoint}", f"community AS {endpoint}_community"
        )
        edges = lookup(edges, endpoint_labels, [endpoint])
    return edges


@cleans_up
def find_communities(
    edges: DataFrame, seed: int = 0, max_steps: int = 1000
) -> DataFrame:
    """Assign a ``community`` label to each ``node``, treating weighted ``edges`` as undirected."""
    with defaulting_to(edges.sparkSession, _HASH_JOIN_CONF):
        return _merge_weak_communities(
            symmetrize_edges(edges), propagate_labels(edges, seed, max_steps)
        )


def propagate_labels(
    edges: DataFrame, seed: int = 0, max_steps: int = 1000
) -> DataFrame:
    """Run label propagation to convergence, or raise ``RuntimeError`` after ``max_steps``."""
    vote_edges = ScratchTable(_build_vote_edges(edges), count=F.count("*"))
    self_loops = vote_edges.rows.filter("source <=> target")
    labels = self_loops.selectExpr("source AS node", "source AS community").distinct()
    step = 0
    node_count = 0
    moved_count = 0
    previous_tables = []
    while step < max_steps:
        if (
            vote_edges.metrics["count"] >= _MANY_BALLOTS
            and moved_count < _INCREMENTAL_THRESHOLD * node_count
        ):
            step += 1
            margins = ScratchTable(
                _reduce_vote_margins(vote_edges.rows, labels, moved_count),
                unsure=count_if(col("lead") < 0),
            )
            active_nodes = margins.rows.filter("lead < 0")
            active_votes = _filter_votes_by_nodes(
                vote_edges.rows, "source", active_nodes, margins.metrics["unsure"]
            )
            updated = _checkpoint_labels(_vote(active_votes, margins.rows, step, seed))
            stable_nodes = margins.rows.filter("lead >= 0")
            labels = updated.rows.unionByName(stable_nodes, allowMissingColumns=True)
            current_tables = [margins, updated]
        else:
            for _ in range(min(_STEPS_PER_PASS, max_steps - step)):
                step += 1
                labels = _vote(vote_edges.rows, labels, step, seed)
            updated = _checkpoint_labels(labels)
            labels = updated.rows
            current_tables = [updated]
            node_count = updated.metrics["voters"]
        for table in previous_tables:
            table.discard()
        moved_count = updated.metrics["moved"]
        previous_tables = current_tables
        if not updated.metrics["restless"]:
            vote_edges.discard()
            return labels.select("node", "community")
    raise RuntimeError(f"the communities have not settled in {max_steps} steps")


def _build_vote_edges(edges: DataFrame) -> DataFrame:
    """Compute the ``vote`` weight that each ``target`` contributes to each ``source``'s label."""
    undirected = sum_by_key(symmetrize_edges(edges), ["source", "target"], ["weight"])
    strengths = undirected.groupBy("target").agg(F.sum("weight").alias("strength"))
    # Down-weight hubs, which have many neighbors. A self-loop lets each node read its own label.
    votes = lookup(undirected, strengths, ["target"]).selectExpr(
        "source", "target", "weight / sqrt(strength) AS vote"
    )
    self_loops = strengths.selectExpr("target AS source", "target", "0D AS vote")
    # Fixed-point sums (scaled by 1e9) are order-independent, which keeps ties deterministic.
    fixed_point_vote = (col("vote").cast("decimal(18,9)") * 10**9).cast("bigint")
    return votes.union(self_loops).withColumn("vote", fixed_point_vote)


def _filter_votes_by_nodes(
    ballots: DataFrame, endpoint: str, nodes: DataFrame, count: int
) -> DataFrame:
    """Keep the vote edges whose ``endpoint`` is in ``nodes``, which has ``count`` rows."""
    keys = nodes.select(col("node").alias(endpoint))
    can_broadcast = count <= _MAX_BROADCAST_NODES
    return lookup(
        ballots, broadcast(keys) if can_broadcast else keys, [endpoint], "left_semi"
    )


def _reduce_vote_margins(
    ballots: DataFrame, labels: DataFrame, moved: int
) -> DataFrame:
    """Reduce each ``lead``, assuming every neighbor that just changed label chose the runner-up."""
    changed_votes = _filter_votes_by_nodes(
        ballots, "target", labels.filter("has_moved"), moved
    )
    margin_deltas = changed_votes.selectExpr(
        "source AS node", "NULL AS community", "-2 * abs(vote) AS lead"
    )
    return (
        labels.select(*margin_deltas.columns)
        .union(margin_deltas)
        .groupBy("node")
        .agg(F.max("community").alias("community"), F.sum("lead").alias("lead"))
    )


def _checkpoint_labels(labels: DataFrame) -> ScratchTable:
    return ScratchTable(
        labels,
        voters=F.count("*"),
        restless=count_if("is_restless"),
        moved=count_if("has_moved"),
    )


def _vote(ballots: DataFrame, labels: DataFrame, step: int, seed: int) -> DataFrame:
    """Run one propagation step, breaking ties in favor of the current label, then at random.

    ``lead`` is a lower bound on the vote margin, and is negative if a label change was deferred.
    """
    vote_totals = (
        lookup(
            ballots,
            labels.selectExpr("node AS target", "community"),
            ["target"],
            "inner",
        )
        .groupBy("source", "community")
        .agg(expr("sum(vote) AS votes"), expr("bool_or(source = target) AS is_own"))
    )
    rank_key = struct("votes", "is_own", keyed_hash(f"tie {step}", seed, "community"))
    best_labels = vote_totals.groupBy(col("source").alias("node")).agg(
        max_by("community", rank_key).alias("best"),
        expr("max_by(community, is_own) AS own"),
        expr("greatest(max(votes) - (sum(abs(votes)) - abs(max(votes))), 0) AS lead"),
    )
    can_update = keyed_uniform(f"move {step}", seed, "node") < _UPDATE_FRACTION
    needs_update = col("best") != col("own")
    return best_labels.select(
        "node",
        when(can_update, col("best")).otherwise(col("own")).alias("community"),
        needs_update.alias("is_restless"),
        (needs_update & can_update).alias("has_moved"),
        when(needs_update & ~can_update, -1).otherwise(col("lead")).alias("lead"),
    )


def _merge_weak_communities(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Merge communities with mostly external weight into their best-connected larger neighbor."""
    community_cols = ["source_community", "target_community"]
    community_edges = materialize(
        sum_by_key(with_communities(edges, labels), community_cols, ["weight"])
    )
    community_edges = community_edges.toDF("community", "neighbor", "weight")
    sizes = community_edges.groupBy("community").agg(
        expr("sum(weight) AS size"),
        expr("sum(if(community = neighbor, weight, 0)) AS inside"),
    )
    weak_community_edges = lookup(
        community_edges, sizes.filter("2 * inside <= size"), ["community"], "inner"
    )
    merge_targets = (
        lookup(
            weak_community_edges,
            sizes.selectExpr("community AS neighbor", "size AS room"),
            ["neighbor"],
        )
        .filter("(room, neighbor) > (size, community)")
        .groupBy("community")
        .agg(expr("max_by(neighbor, struct(weight / sqrt(room), neighbor)) AS host"))
    )
    return lookup(labels, merge_targets, ["community"]).selectExpr(
        "node", "coalesce(host, community) AS community"
    )
