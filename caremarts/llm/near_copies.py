"""Exact Jaccard similarity join on word shingles, with prefix filtering under multiple orderings.

Under any global ordering, two similar sets share a shingle in their prefixes. Candidates are
bucketed by prefix shingle under the first ordering and must pass the prefix filter under every
other ordering (Rong et al., 2013) before their exact intersection is computed.

Clustering documents does not require every link. Each bucket's members are first compared with its
center, which connects a cluster of near-duplicates with one comparison per member. All remaining
pairs that are not yet known to be in the same component are then checked.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    count,
    expr,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    when,
    zip_with,
)

from caremarts.llm.corpus import document_key, pack_row
from caremarts.llm.link_counts import count_cross_set_links
from caremarts.llm.shingles import BITMAP_WORDS, Similarity, profile_shingle_sets
from caremarts.operators.graphs import connected_components
from caremarts.operators.joins import lookup, tiled_join
from caremarts.sources.scratch import ScratchTable, cleans_up, materialize

# Above this many unresolved pairs per bucket member, try more centers as long as each round
# reduces the pair count enough.
_OPEN_PAIRS_PER_MEMBER = 500
_MEMBER_COLUMNS = ["shingle", "node", "size", "reach"]


def cluster_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), count_links: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's lowest id).

    Texts are tokenized on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle
    size forms one shingle. A null or blank text has no shingles and no links; long texts are never
    truncated. The similarity threshold is inclusive. Every input row, including duplicates, gives
    one output row. Rows with a null id can be linked, but ``component_id`` is null only if the
    component has no other id. Empty input gives empty output. Other columns are ignored.

    ``count_links`` adds ``n_links``: the number of other linked rows, including exact duplicates.
    """
    return _with_cluster_representative(docs, similarity, count_links).selectExpr(
        "key.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        *["n_links"] * count_links,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per :func:`cluster_near_duplicates` component, with the columns of ``docs``.

    The row with the lowest id is kept. Rows with the same id and text are deduplicated.
    """
    representatives = (
        _with_cluster_representative(docs, similarity)
        .filter("key = first")
        .select("key")
    )
    # With keys of exactly the same type, the join and the deduplication share one shuffle.
    key = document_key("text").cast(representatives.schema["key"].dataType)
    rows = docs.select(key.alias("key"), pack_row(docs).alias("row"))
    return (
        rows.join(representatives, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    A set is identified by its lowest document id. The first DataFrame has ``left_id``, the greater
    ``right_id`` and ``jaccard``, and grows quadratically with cluster size. The second has
    ``doc_id`` and ``set_id``. Edge cases are handled as in :func:`cluster_near_duplicates`.
    """
    members, sets = _build_distinct_sets(docs, similarity)
    candidates = _generate_candidate_pairs(
        _build_prefix_buckets(sets, similarity), sets, similarity
    )
    links = _verified(candidates, sets, similarity)
    for side in ("source", "target"):
        links = links.join(
            sets.selectExpr(f"node AS {side}", f"first.doc_id AS {side}_id"), side
        )
    pairs = links.selectExpr(
        "least(source_id, target_id) AS left_id",
        "greatest(source_id, target_id) AS right_id",
        "jaccard",
    )
    doc_sets = lookup(members, sets.select("set_key", "first"), ["set_key"])
    return pairs, doc_sets.selectExpr(
        "key.doc_id", "coalesce(first, key).doc_id AS set_id"
    )


def _min_document_key(key: str) -> Column:
    return min_by(key, struct(col(f"{key}.doc_id").isNull(), key)).alias("first")


def _build_distinct_sets(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their ``set_key``, and the distinct sets with a ``node`` id."""
    members = materialize(profile_shingle_sets(docs, similarity))
    grouped = members.filter("set_key IS NOT NULL").groupBy("set_key")
    sets = grouped.agg(
        _min_document_key("key"),
        F.max("n_shingles").alias("size"),
        any_value("profile", ignoreNulls=True).alias("profile"),
    )
    nodes = sets.withColumn("node", monotonically_increasing_id())
    return members.drop("profile"), materialize(nodes)


@cleans_up
def _with_cluster_representative(
    docs: DataFrame, similarity: Similarity, count_links: bool = False
) -> DataFrame:
    members, sets = _build_distinct_sets(docs, similarity)
    components = _find_connected_components(sets, similarity)
    if count_links:
        members = _with_link_count(
            members, _with_component(sets, components), similarity
        )
    labelled = _with_component(sets.select("set_key", "first", "node"), components)
    representatives = labelled.groupBy("component").agg(_min_document_key("first"))
    assignments = lookup(
        labelled.select("set_key", "component"), representatives, ["component"]
    )
    return lookup(members, assignments, ["set_key"]).selectExpr(
        "key", "n_shingles", "coalesce(first, key) AS first", *["n_links"] * count_links
    )


def _with_link_count(
    members: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add ``n_links``: the number of other rows with the same or a similar shingle set."""
    by_set = members.filter("set_key IS NOT NULL").groupBy("set_key")
    doc_counts = by_set.agg(count("*").alias("copies"))
    profiled = sets.filter("profile IS NOT NULL").join(doc_counts, "set_key")
    linkable = profiled.select(
        "set_key", "component", "size", "copies", "profile.shared"
    )
    link_counts = count_cross_set_links(materialize(linkable), similarity)
    link_counts = link_counts.union(doc_counts.selectExpr("set_key", "copies - 1"))
    totals = link_counts.groupBy("set_key").agg(F.sum("n_links").alias("n_links"))
    return lookup(members, totals, ["set_key"]).fillna({"n_links": 0})


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _find_connected_components(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each linked ``node`` with its ``component``."""

    def merge_components(pairs: DataFrame, existing: DataFrame | None) -> DataFrame:
        links = _verified(pairs, sets, similarity).select("source", "target")
        return connected_components(
            links if existing is None else links.union(existing)
        )

    members = _build_prefix_buckets(sets, similarity)
    components = None
    n_pairs = math.inf
    while True:
        with_centers = ScratchTable(_assign_bucket_centers(members))
        pairs = with_centers.rows.filter("center IS NOT NULL").select("node", "center")
        components = merge_components(pairs.toDF("source", "target"), components)
        unresolved = ScratchTable(
            _filter_unresolved_buckets(
                _with_component(with_centers.rows.select(*_MEMBER_COLUMNS), components)
            ),
            members=count("*"),
            pairs=expr("coalesce(sum(if(is_outsider, bucket_size, 0)), 0)"),
        )
        members = unresolved.rows
        prev_n_pairs = n_pairs
        n_pairs = unresolved.metrics["pairs"]
        if (
            not _OPEN_PAIRS_PER_MEMBER * unresolved.metrics["members"]
            < n_pairs
            < 0.9 * prev_n_pairs
        ):
            break
    return (
        merge_components(
            _generate_candidate_pairs(members, sets, similarity), components
        )
        if n_pairs
        else components
    )


def _build_prefix_buckets(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per ``shingle`` in each set's prefix under the first ordering.

    ``reach`` is the positional filter bound. If this is the first shingle two sets share, their
    overlap is limited to it and the shingles after it. ``reach`` is the largest size of the other
    set for which that overlap could meet the threshold.
    """
    numerator, denominator = similarity.fraction.as_integer_ratio()
    prefix_length = f"int(size(profile.shared) - (size * {numerator} + {denominator - 1}) DIV {denominator} + 1)"
    prefix_shingles = sets.filter("profile IS NOT NULL").selectExpr(
        "node",
        "size",
        "bigint(size(profile.shared)) AS shared",
        f"posexplode(slice(profile.shared, 1, {prefix_length})) AS (position, shingle)",
    )
    return prefix_shingles.selectExpr(
        "shingle",
        "node",
        "size",
        f"(shared - position) * {numerator + denominator} DIV {numerator} - size AS reach",
        "node AS component",
        "true AS is_outsider",
    )


def _assign_bucket_centers(members: DataFrame) -> DataFrame:
    """Remove one center from each bucket and set it as ``center`` on members that could match it.

    The center is the ``is_outsider`` member with the smallest fraction of rarer shingles. Members
    whose ``size`` or ``reach`` rules out any match in their bucket are also dropped.
    """
    center_expr = (
        "max(struct(is_outsider, reach / size, node, size, reach, component)) AS best"
    )
    buckets = members.groupBy("shingle").agg(
        *map(
            expr,
            [
                center_expr,
                "min(size) AS least_size",
                "max(reach) AS most_reach",
                "count(*) AS n",
            ],
        )
    )
    is_candidate = (
        "component != best.component AND size <= best.reach AND best.size <= reach"
    )
    return (
        lookup(members, buckets.filter("n > 1"), ["shingle"], "inner")
        .filter("node != best.node AND least_size <= reach AND size <= most_reach")
        .selectExpr(*_MEMBER_COLUMNS, f"if({is_candidate}, best.node, NULL) AS center")
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep buckets with multiple components; ``is_outsider`` flags members outside the largest."""
    component_counts = (
        members.groupBy("shingle", "component").count().groupBy("shingle")
    )
    buckets = component_counts.agg(
        F.sum("count").alias("bucket_size"),
        expr("max(struct(count, component)) AS largest"),
    )
    unresolved = lookup(
        members, buckets.filter("largest.count < bucket_size"), ["shingle"], "inner"
    )
    return unresolved.selectExpr(
        *_MEMBER_COLUMNS,
        "component",
        "component != largest.component AS is_outsider",
        "bucket_size",
    )


def _generate_candidate_pairs(
    members: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Pair each ``is_outsider`` member with possible matches from other components in its buckets.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric
    difference, which prunes most pairs inside the join.
    """
    bitmaps = sets.filter("profile IS NOT NULL").selectExpr(
        "node", "size(profile.shared) AS shared", "profile.bitmap"
    )
    left = members.join(bitmaps, "node")
    right = left.toDF(
        *(name if name == "shingle" else f"other_{name}" for name in left.columns)
    )
    joined = tiled_join(
        left.filter("is_outsider"), right, ["shingle"], ("node", "other_node")
    )
    word_indices = range(BITMAP_WORDS)
    hamming = " + ".join(
        f"bit_count(bitmap[{n}] ^ other_bitmap[{n}])" for n in word_indices
    )
    return (
        joined.filter(
            "component != other_component AND (node < other_node OR NOT other_is_outsider)"
        )
        .filter("size <= other_reach AND other_size <= reach")
        .filter(
            _meets_jaccard_threshold(
                expr(f"(shared + other_shared - ({hamming})) DIV 2"), similarity
            )
        )
        .selectExpr("other_node AS source", "node AS target")
    )


def _meets_jaccard_threshold(common: Column, similarity: Similarity) -> Column:
    numerator, denominator = similarity.fraction.as_integer_ratio()
    return (
        common.cast("bigint") * (numerator + denominator)
        >= (col("size") + col("other_size")) * numerator
    )


def _verified(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the pairs that pass the remaining prefix filters and then the exact Jaccard check.

    ``target`` can be a heavily skewed join key. It is joined last, when the rows are wide enough
    for adaptive query execution to detect and split the skewed partitions.
    """
    profiles = sets.filter("profile IS NOT NULL").select(
        "node", "size", "profile.shared", "profile.other_prefixes"
    )
    joined = (
        pairs.distinct()
        .join(profiles.toDF("source", "size", "shared", "prefixes"), "source")
        .join(
            profiles.toDF("target", "other_size", "other_shared", "other_prefixes"),
            "target",
        )
    )
    prefix_matches = zip_with("prefixes", "other_prefixes", arrays_overlap)
    overlap = when(
        array_min(prefix_matches), size(array_intersect("shared", "other_shared"))
    )
    jaccard = (overlap / (col("size") + col("other_size") - overlap)).alias("jaccard")
    return joined.filter(_meets_jaccard_threshold(overlap, similarity)).select(
        "source", "target", jaccard
    )
