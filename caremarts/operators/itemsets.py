"""Frequent itemset mining over distinct rows of ``basket`` and ``item``.

Infrequent items are removed before a basket is collected into an array, so its length is bounded
by the number of frequent items rather than by its input row count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    sort_array,
    when,
)

from caremarts.operators.joins import lookup
from caremarts.operators.rows import union_batches
from caremarts.sources.scratch import materialize

_MAX_UNEXPANDED = 100


def _aggregate_baskets(basket_items: DataFrame, frequent_items: DataFrame) -> DataFrame:
    """Count the ``baskets`` for each distinct sorted array of two or more frequent ``items``."""
    return (
        lookup(basket_items, frequent_items, ["item"], "left_semi")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
        .filter("size(items) > 1")
        .groupBy("items")
        .agg(count("*").alias("baskets"))
    )


def _explode_next_item(baskets: DataFrame) -> DataFrame:
    """Emit one row per ``item`` except the last, keeping only the subsequent ones in ``items``."""
    return (
        baskets.selectExpr(
            "*", "posexplode(slice(items, 1, size(items) - 1)) AS (index, item)"
        )
        .withColumn("items", expr("slice(items, index + 2, size(items))"))
        .drop("index")
    )


def find_frequent_pairs(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Find the pairs ``item_a < item_b`` that occur ``together`` in at least ``min_count`` baskets.

    ``count_a`` and ``count_b`` count the baskets containing each item. The largest baskets, fewer
    than ``min_count`` of them, are never exploded into pairs: a frequent pair must also occur in
    other baskets, so they only add to the counts of pairs found there.
    """
    sizes = basket_items.groupBy("basket").count()
    largest = sizes.orderBy(desc("count"), "basket").take(
        min(min_count - 1, _MAX_UNEXPANDED)
    )
    is_largest = col("basket").isin([row.basket for row in largest])
    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(
            count("*").alias("count"),
            collect_list(when(is_largest, col("basket"))).alias("largest"),
        )
        .filter(col("count") >= min_count)
    )

    pairs = (
        _explode_next_item(
            _aggregate_baskets(basket_items.filter(~is_largest), frequent_items)
        )
        .selectExpr("item AS item_a", "explode(items) AS item_b", "baskets")
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
    )
    for side in "ab":
        item_stats = frequent_items.toDF(
            *(f"{name}_{side}" for name in frequent_items.columns)
        )
        pairs = lookup(pairs, item_stats, [f"item_{side}"], "inner")
    support_expr = "baskets + size(array_intersect(largest_a, largest_b)) AS together"
    pair_counts = pairs.selectExpr(
        "item_a", "item_b", support_expr, "count_a", "count_b"
    )
    return pair_counts.filter(col("together") >= min_count)


def find_frequent_itemsets(
    basket_items: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Find each frequent, sorted ``itemset`` of 2 to ``max_size`` items and its ``baskets`` count.

    Each pass extends only the itemsets that reached ``min_count``, by one item. The cost of a very
    large basket is therefore bounded by the frequent itemsets. The search stops at ``max_size``,
    a limit that MLlib's FP-growth does not offer.
    """
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_count)
    )
    baskets = materialize(_aggregate_baskets(basket_items, frequent_items))
    candidates = baskets.withColumn("prefix", F.slice("items", 1, 0))

    results = []
    for _ in range(2, max_size + 1):
        extended = _explode_next_item(candidates).selectExpr(
            "array_append(prefix, item) AS prefix", "items", "baskets"
        )
        frequent_itemsets = materialize(
            extended.select("prefix", explode("items").alias("item"), "baskets")
            .groupBy("prefix", "item")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(col("baskets") >= min_count)
        )
        results.append(
            frequent_itemsets.selectExpr(
                "array_append(prefix, item) AS itemset", "baskets"
            )
        )
        frequent_extensions = frequent_itemsets.groupBy("prefix").agg(
            collect_list("item").alias("viable")
        )
        candidates = (
            lookup(extended, frequent_extensions, ["prefix"], "inner")
            .selectExpr(
                "prefix",
                "sort_array(array_intersect(items, viable)) AS items",
                "baskets",
            )
            .filter("size(items) > 1")
        )
    return union_batches(*results)
