"""Reproducible samples and permutations, independent of row order and partitioning."""

import math
from bisect import bisect_left
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, first, least, lit, shiftright

from caremarts.functions.draws import keyed_hash, keyed_uniform
from caremarts.operators.ordering import assign_dense_ids, assign_random_ids
from caremarts.operators.rows import repeat_rows
from caremarts.session import get_shuffle_partitions

_HISTOGRAM_BITS = 12


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {fraction}")


def drop_fraction(df: DataFrame, key: str, rate: float, seed: int) -> DataFrame:
    """Drop each key independently with probability ``rate``."""
    _validate_fraction(rate)
    return df.filter(keyed_uniform("drop", seed, key) >= rate)


def sample_exact(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Uniformly sample exactly ``floor(N * fraction)`` of N rows. ``key`` must be unique.

    The rows with the lowest hashes are selected. A fixed-size histogram of the hashes locates the
    cutoff bin, so only the rows in that bin have to be ranked.
    """
    _validate_fraction(fraction)
    hashed = df.withColumn("_draw", keyed_hash("sample", seed, key))
    bin_no = shiftright("_draw", 64 - _HISTOGRAM_BITS)
    histogram = sorted(hashed.groupBy(bin_no).count().collect())
    bin_sizes = [size for _, size in histogram]
    sample_size = math.floor(sum(bin_sizes) * Fraction(str(fraction)))
    if not sample_size:
        return df.limit(0)

    cutoff_index = bisect_left(list(accumulate(bin_sizes)), sample_size)
    cutoff_bin, _ = histogram[cutoff_index]
    ranked = assign_dense_ids(
        hashed.filter(bin_no == cutoff_bin), ["_draw", key], "_rank", key
    )
    remainder = ranked.filter(
        col("_rank") <= sample_size - sum(bin_sizes[:cutoff_index])
    ).drop("_rank")
    return hashed.filter(bin_no < cutoff_bin).unionByName(remainder).drop("_draw")


def shuffle_rows(
    df: DataFrame, key: str, seed: int, copies_per_task: int = 10_000
) -> DataFrame:
    """Assign each row a position in a random permutation, as ``row_no`` from 1 to N.

    Rows that share a ``key`` must be exact duplicates. Each duplicate gets its own hash, so
    duplicates are permuted like any other rows.
    """
    values = [first(name).alias(name) for name in df.columns if name != key]
    deduped = df.groupBy(key).agg(count("*").alias("_copies"), *values)

    # Restore duplicates in chunks to spread a heavily duplicated row across many tasks.
    chunks = repeat_rows(deduped, ceil(col("_copies") / copies_per_task), "_chunk")
    remaining = col("_copies") - (col("_chunk") - 1) * copies_per_task
    copies = repeat_rows(
        chunks.repartition(get_shuffle_partitions(df.sparkSession), key, "_chunk"),
        least(remaining, lit(copies_per_task)),
        "_copy",
    )
    numbered = assign_random_ids(copies, [key, "_chunk", "_copy"], "row_no", seed)
    return numbered.select("row_no", *df.columns)
