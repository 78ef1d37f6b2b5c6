"""Deterministic, hash-based random values.

Each value is a hash of a seed and a row's key. Unlike ``rand(seed)``, it is stable across
repartitioning and task retries.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, shiftrightunsigned, when, xxhash64


def keyed_hash(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a 64-bit hash per key. Different salts give independent values for the same seed."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def keyed_uniform(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed value in [0, 1) per key."""
    return shiftrightunsigned(keyed_hash(salt, seed, *keys), 11) / float(2**53)


def assign_cohort(
    key: Column | str,
    weights: Mapping[str | int, float],
    seed: int,
    salt: str = "cohort",
) -> Column:
    """Assign each key a label from ``weights``, with probability proportional to its weight."""
    if not weights or min(weights.values()) <= 0:
        raise ValueError("every label needs a positive weight")
    *labels, last_label = weights
    random_value = keyed_uniform(salt, seed, key) * sum(weights.values())
    thresholds = accumulate(weights.values())
    choices = [
        when(random_value < threshold, lit(label))
        for label, threshold in zip(labels, thresholds)
    ]
    return coalesce(*choices, lit(last_label))
