"""Deduplicating, reshaping and comparing tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    max_by,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``. Empty strings cast to another type are null."""

    def cast_field(field: StructField) -> Column:
        value = df[field.name]
        if df.schema[field.name].dataType == StringType() != field.dataType:
            value = when(value != "", value)
        return value.cast(field.dataType).alias(field.name)

    return df.select(*map(cast_field, schema))


def replace_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Replace a column with a value derived from the row, moving it to the last position."""
    return df.select(
        *(column for column in df.columns if column != name), value.alias(name)
    )


def mask_when(df: DataFrame, condition: Column, columns: Sequence[str]) -> DataFrame:
    """Set all of ``columns`` to null in the rows where ``condition`` is true."""
    return df.withColumns(
        {name: when(condition, None).otherwise(df[name]) for name in columns}
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union all batches by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, batches)


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by``, or any row if omitted.

    Both forms are aggregations, so hot keys are partially aggregated before the shuffle.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    values = struct(*(name for name in df.columns if name not in keys))
    deduped = df.groupBy(*keys).agg(max_by(values, struct(*order_by)).alias("_kept"))
    return deduped.select(*keys, "_kept.*").select(*df.columns)


def repeat_rows(df: DataFrame, count: Column, output_col: str) -> DataFrame:
    """Explode each row into ``count`` rows, numbered from 1 in ``output_col``.

    A count that is null or below 1 produces no rows.
    """
    return df.withColumn(output_col, explode(when(count > 0, sequence(lit(1), count))))


def sum_by_key(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum each measure per key, keeping its column name. The sum is null if all values are null."""
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def fill_missing_periods(
    counts: DataFrame, keys: Sequence[str], period_col: str, all_periods: Column
) -> DataFrame:
    """Zero-fill ``counts`` so that every key has a row for each of ``all_periods``."""
    measures = [name for name in counts.columns if name not in (*keys, period_col)]
    grid = counts.select(*keys).distinct().withColumn(period_col, explode(all_periods))
    zeros = grid.withColumns({name: lit(0) for name in measures})
    return sum_by_key(counts.unionByName(zeros), [*keys, period_col], measures)


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that differ between two snapshots of a table with unique, non-null ``keys``.

    ``change_type`` is ``insert`` or ``update`` with the new values, or ``delete`` with the old.
    """
    values = struct(*(name for name in old.columns if name not in keys))
    before, after = col("_before"), col("_after")
    joined = old.select(*keys, values.alias("_before")).join(
        new.select(*keys, values.alias("_after")), list(keys), "full"
    )
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        joined.filter(~before.eqNullSafe(after))
        .select(
            *keys,
            coalesce(after, before).alias("_row"),
            change_type.alias("change_type")
        )
        .select(*keys, "_row.*", "change_type")
    )
