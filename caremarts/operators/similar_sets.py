"""Set similarity join that finds a given number of peers per set without comparing all pairs.

Items are sorted by ascending frequency. The first common items of two similar sets occur early in
that order, so each set is assigned to one bucket for every prefix of items that it could share. In
a small bucket, a set is compared with all members. In an oversized one it is compared with the few
smallest, and if any set still lacks peers, the bucket is recursively split by the next shared item.

There are no false negatives: two similar sets share a bucket after every split, and once the prefix
covers their whole intersection, the bucket's smallest other members are at least as similar.

Split depth grows with the number of sets, so members and pairs grow faster than the input. To avoid
shuffling them, once an oversized bucket fits in a task, that task runs all the remaining splits and
comparisons and emits only the top peers.
"""

from fractions import Fraction
from itertools import pairwise

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    lit,
    rank,
)

from caremarts.operators import set_buckets
from caremarts.operators.joins import lookup
from caremarts.operators.ordering import assign_dense_ids, top_n_per_group
from caremarts.operators.rows import union_batches
from caremarts.session import get_shuffle_partitions
from caremarts.sources.scratch import ScratchTable, materialize

cloudpickle.register_pickle_by_value(set_buckets)


def find_similar_sets(
    set_items: DataFrame,
    threshold: Fraction,
    min_size: int = 1,
    peers: int = 1,
    bucket_size: int = 64,
    task_items: int = 2**22,
) -> DataFrame:
    """Return up to ``peers`` matches per set, as rows of ``id``, ``peer_id`` and ``similarity``.

    ``set_items`` has distinct rows of ``id`` and ``item``, with items from a bounded vocabulary.
    Peers are sets of at least ``min_size`` items with a Jaccard similarity of at least
    ``threshold``. ``bucket_size`` trades comparisons against splits; it may change which peers are
    found first, but not how many are returned. A bucket fits in a task if its sets hold at most
    ``task_items`` items in total. That bounds task memory and does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    sets = _apply_size_filter(
        _build_ranked_sets(set_items, min_size), threshold, min_size
    )
    bucket_size = max(bucket_size, peers)
    matches: list[DataFrame] = []
    level = _store_level(
        _split_buckets(sets.withColumns({"bucket": lit(0), "passed": lit(0)}), 1)
    )
    depth = 1
    while not matches or level.metrics["members"]:
        task_buckets = materialize(
            _select_task_sized_buckets(level.rows, bucket_size, task_items)
        )
        task_members = lookup(
            lookup(level.rows, task_buckets, ["bucket"], "left_semi"),
            sets,
            ["id", "size"],
        )
        task_results = materialize(
            _search_in_tasks(task_members, depth, threshold, peers, bucket_size)
        )
        unfinished = task_results.filter("unfinished IS NOT NULL").selectExpr(
            "unfinished AS bucket"
        )
        finished = materialize(
            lookup(task_buckets, unfinished, ["bucket"], "left_anti")
        )
        remaining = lookup(level.rows, finished, ["bucket"], "left_anti")

        buckets = ScratchTable(
            _build_candidate_buckets(remaining, bucket_size, peers),
            crowded=count_if("is_crowded"),
        )
        probes = lookup(
            _filter_members_needing_peers(remaining, matches, peers, depth - 1),
            buckets.rows,
            ["bucket"],
            "inner",
        )
        verified = materialize(_verify_candidates(probes, sets, depth, threshold))
        matches.append(verified.withColumn("depth", lit(depth)))
        matches.append(task_results.filter("unfinished IS NULL").drop("unfinished"))
        if not buckets.metrics["crowded"]:
            buckets.discard()
            break

        oversized = buckets.rows.filter("is_crowded")
        unsatisfied = lookup(
            _filter_members_needing_peers(remaining, matches, peers, depth),
            oversized,
            ["bucket"],
            "left_semi",
        )
        to_split = lookup(
            level.rows, unsatisfied.select("bucket").distinct(), ["bucket"], "left_semi"
        )
        # A large set is in many buckets and fans out from each, so repartition to avoid skew.
        repartitioned = lookup(to_split, sets, ["id", "size"]).repartition(
            get_shuffle_partitions(sets.sparkSession), "id", "bucket"
        )
        depth += 1
        previous_level = level
        level = _store_level(_split_buckets(repartitioned, depth))
        previous_level.discard()
        buckets.discard()
    level.discard()
    return _select_top_peers_by_depth(union_batches(*matches), peers)


def _build_ranked_sets(set_items: DataFrame, min_size: int) -> DataFrame:
    """Return each ``id`` with its ``size`` and its ``items`` as frequency ranks, rarest first."""
    counts = materialize(set_items.groupBy("item").count())
    ranks = assign_dense_ids(counts, ["count", "item"], "rank")
    return materialize(
        lookup(set_items, ranks, ["item"], "inner")
        .groupBy("id")
        .agg(expr("sort_array(collect_list(CAST(rank AS INT))) AS items"))
        .withColumn("size", F.size("items"))
        .filter(col("size") >= min_size)
    )


def _apply_size_filter(
    sets: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Drop sets with no size-compatible candidate and add ``slack``, the maximum unshared items."""
    # Safe to collect: one row per distinct size, so at most one per item in the vocabulary.
    counts = dict(sets.groupBy("size").count().collect())
    unmatched_sizes = {size for size, count in counts.items() if count == 1}
    for smaller, larger in pairwise(sorted(counts)):
        if smaller >= threshold * larger:
            unmatched_sizes -= {smaller, larger}

    size = col("size")
    num = threshold.numerator
    denom = threshold.denominator
    min_overlap = ceil(
        greatest(size * num / denom, (size + min_size) * num / (num + denom))
    )
    return sets.filter(~size.isin(unmatched_sizes)).withColumn(
        "slack", (size - min_overlap).cast("int")
    )


def _split_buckets(members: DataFrame, depth: int) -> DataFrame:
    """Explode members into one sub-bucket per item that could be their ``depth``-th shared item.

    ``passed`` counts a set's items up to and including the last item of its bucket's prefix.
    """
    next_items = f"posexplode(slice(items, passed + 1, slack + {depth} - passed)) AS (skipped, item)"
    return members.selectExpr("*", next_items).selectExpr(
        "id",
        "size",
        "slack",
        "items",
        "xxhash64(bucket, item) AS bucket",
        "passed + skipped + 1 AS passed",
    )


def _store_level(members: DataFrame) -> ScratchTable:
    return ScratchTable(members.drop("items", "slack"), members=F.count("*"))


def _select_task_sized_buckets(
    members: DataFrame, bucket_size: int, task_items: int
) -> DataFrame:
    """Return the buckets with more than ``bucket_size`` members that still fit in one task."""
    stats = members.groupBy("bucket").agg(
        expr("count(*) AS crowd"), expr("sum(size) AS load")
    )
    return stats.filter(f"crowd > {bucket_size} AND load <= {task_items}").select(
        "bucket"
    )


def _search_in_tasks(
    members: DataFrame, depth: int, threshold: Fraction, peers: int, bucket_size: int
) -> DataFrame:
    id_type = members.schema["id"].dataType.simpleString()
    # This stage is compute-heavy for its input size, so the partitions must not be coalesced.
    repartitioned = members.repartition(
        get_shuffle_partitions(members.sparkSession), "bucket"
    )
    return repartitioned.groupBy("bucket").applyInArrow(
        lambda bucket: set_buckets.search_bucket(
            bucket, depth, threshold, peers, bucket_size
        ),
        f"id {id_type}, peer_id {id_type}, similarity double, depth int, unfinished bigint",
    )


def _filter_members_needing_peers(
    members: DataFrame, matches: list[DataFrame], peers: int, depth: int
) -> DataFrame:
    """Keep members whose set has fewer than ``peers`` matches up to and including ``depth``."""
    if not matches:
        return members
    pairs = union_batches(*matches).filter(col("depth") <= depth)
    counts = pairs.groupBy("id").agg(F.size(collect_set("peer_id")).alias("count"))
    return lookup(members, counts.filter(col("count") >= peers), ["id"], "left_anti")


def _select_top_peers_by_depth(matches: DataFrame, peers: int) -> DataFrame:
    """Return each set's top peers up to the depth where it had enough; tasks may search deeper."""
    grouped = matches.repartition("id").groupBy("id", "peer_id", "similarity")
    num_earlier = rank().over(Window.partitionBy("id").orderBy("depth")) - 1
    ranked = grouped.agg(F.min("depth").alias("depth")).withColumn(
        "earlier", num_earlier
    )
    order_by = [desc("similarity"), "peer_id"]
    top_peers = top_n_per_group(
        ranked.filter(col("earlier") < peers), ["id"], order_by, peers
    )
    return top_peers.select("id", "peer_id", "similarity")


def _build_candidate_buckets(
    members: DataFrame, bucket_size: int, peers: int
) -> DataFrame:
    """Return the ``candidates`` of each multi-member bucket; ``is_crowded`` flags oversized ones.

    An oversized bucket keeps ``peers + 1`` candidates, since the probing set may be among them.
    """
    member = "struct(size AS peer_size, id AS peer_id, passed AS peer_passed)"
    smallest_candidates = f"slice(sort_array(candidates), 1, {peers + 1})"
    return (
        top_n_per_group(members, ["bucket"], ["size", "id"], bucket_size + 1)
        .groupBy("bucket")
        .agg(expr(f"collect_list({member}) AS candidates"))
        .filter("size(candidates) > 1")
        .withColumn("is_crowded", F.size("candidates") > bucket_size)
        .withColumn(
            "candidates", expr(f"if(is_crowded, {smallest_candidates}, candidates)")
        )
    )


def _verify_candidates(
    probes: DataFrame, sets: DataFrame, depth: int, threshold: Fraction
) -> DataFrame:
    """Return the ``candidates`` of each probe that meet the threshold, with exact similarity."""
    num = threshold.numerator
    denom = threshold.denominator
    meets_threshold = f"shared * {num + denom} >= (size + peer_size) * {num}"
    # Positional filter: prune pairs that miss the threshold even if all remaining items are shared.
    max_overlap = expr(f"{depth} + least(size - passed, peer_size - peer_passed)")
    pairs = (
        probes.select("id", "size", "passed", inline("candidates"))
        .withColumn("shared", max_overlap)
        .filter(f"id != peer_id AND {meets_threshold}")
        .select("id", "size", "peer_id", "peer_size")
        .distinct()
    )
    items = sets.select("id", "items")
    paired = lookup(
        lookup(pairs, items, ["id"]), items.toDF("peer_id", "peer_items"), ["peer_id"]
    )
    return (
        paired.withColumn("shared", expr("size(array_intersect(items, peer_items))"))
        .filter(meets_threshold)
        .selectExpr(
            "id", "peer_id", "shared / (size + peer_size - shared) AS similarity"
        )
    )
