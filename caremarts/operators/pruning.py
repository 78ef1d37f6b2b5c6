"""Data-skipping filters that read only the parts of a sorted table relevant to a batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

MAX_RANGES = 200
_BIT_SHIFTS = range(3, 64, 3)


def build_key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a range predicate for Parquet pushdown that covers a batch's integer ``key`` values.

    Nearby keys share a range, and ranges are widened just enough to keep their number within about
    ``MAX_RANGES``. An outlier key therefore adds one range instead of including the whole gap.
    """
    keys = batch.select(col(key).cast("bigint").alias("key")).dropna()
    counts = keys.selectExpr(
        *(f"approx_count_distinct(key >> {n}, 0.1)" for n in _BIT_SHIFTS)
    ).first()
    shift = next(
        shift for shift, count in zip(_BIT_SHIFTS, counts) if count <= MAX_RANGES
    )
    ranges = (
        keys.groupBy(shiftright("key", shift)).agg(F.min("key"), F.max("key")).collect()
    )
    return expr(
        _build_balanced_or(
            [f"`{key}` >= {low} AND `{key}` <= {high}" for _, low, high in ranges]
        )
    )


def _build_balanced_or(conditions: list[str]) -> str:
    """Build a balanced tree of ORs, since a long chain would be too deep for the planner."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else "false"
    mid = len(conditions) // 2
    return f"({_build_balanced_or(conditions[:mid])}) OR ({_build_balanced_or(conditions[mid:])})"
