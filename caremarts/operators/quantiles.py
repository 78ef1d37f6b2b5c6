"""Exact quantiles of large groups, computed from histograms instead of sorted rows."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from caremarts.operators.joins import lookup


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the ``count``, cumulative count (``up_to``) and ``group_size`` per group and value.

    One task processes all distinct values of a group, so their cardinality must be bounded.
    """
    group_window = Window.partitionBy(*keys)
    counts = df.groupBy(*keys, value_col).count()
    return counts.withColumns(
        {
            "up_to": F.sum("count").over(group_window.orderBy(value_col)),
            "group_size": F.sum("count").over(group_window),
        }
    )


def _reaches_quantile(cumulative_count: Column, quantile: Fraction) -> Column:
    return (
        cumulative_count * quantile.denominator
        >= col("group_size") * quantile.numerator
    )


def histogram_quantile(value_col: str, quantile: Fraction) -> Column:
    """Aggregate a cumulative histogram to the value at rank ``ceil(quantile * n)``."""
    return F.min(when(_reaches_quantile(col("up_to"), quantile), col(value_col)))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bucket: Column,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's ``group_size`` n and its value at rank ``ceil(q * n)`` per quantile q.

    Null values are ignored. ``bucket`` bins the value and must be monotonically non-decreasing.
    One pass counts rows per bucket; a second counts individual values, but only in the buckets
    that contain a quantile.
    """
    bucketed = df.filter(col(value_col).isNotNull()).select(
        *keys, value_col, bucket.alias("_bucket")
    )
    rows_before = col("up_to") - col("count")
    contains_quantile = lit(False)
    for q in quantiles.values():
        contains_quantile |= _reaches_quantile(col("up_to"), q) & ~_reaches_quantile(
            rows_before, q
        )
    target_buckets = (
        cumulative_histogram(bucketed, keys, "_bucket")
        .filter(contains_quantile)
        .select(*keys, "_bucket", "group_size", rows_before.alias("_before"))
    )

    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(value_col)
    return (
        lookup(bucketed, target_buckets, [*keys, "_bucket"], "inner")
        .groupBy(*target_buckets.columns, value_col)
        .count()
        .withColumn("up_to", col("_before") + F.sum("count").over(bucket_window))
        .groupBy(*keys, "group_size")
        .agg(
            *(
                histogram_quantile(value_col, q).alias(name)
                for name, q in quantiles.items()
            )
        )
    )
