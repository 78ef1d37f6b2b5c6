"""Table profiling: row counts, column statistics and heavy hitters."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    posexplode,
    spark_partition_id,
)

from caremarts.operators.rows import union_batches
from caremarts.schemas import INT, STRING, table_schema
from caremarts.sources.literals import literal_table

_STATISTICS = ["row_count", "null_count", "empty_count", "distinct_count", "top_count"]

# Per-partition sketches are merged in two stages: into this many buckets, then across buckets.
MERGE_LANES = 1024


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``table_name`` and ``row_count``."""
    counts = [
        table.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, table in tables.items()
    ]
    return union_batches(*counts)


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null, empty-string, distinct and top-value counts for each column.

    Each table is scanned once. Values are pre-aggregated map-side, and columns are identified by
    an integer index rather than by name to reduce shuffle size.
    """
    columns, unpivoted = [], []
    for name, table in tables.items():
        string_values = array(
            *(table[column].cast("string") for column in table.columns)
        )
        exploded = table.select(posexplode(string_values).alias("index", "value"))
        unpivoted.append(
            exploded.select((col("index") + len(columns)).alias("column_no"), "value")
        )
        columns += [(name, column) for column in table.columns]

    frequencies = union_batches(*unpivoted).groupBy("column_no", "value").count()
    statistics = frequencies.groupBy("column_no").agg(
        expr("sum(count) AS row_count"),
        expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
        expr("sum(count) FILTER (WHERE value = '') AS empty_count"),
        expr("count(value) AS distinct_count"),
        expr("max(count) FILTER (WHERE value IS NOT NULL) AS top_count"),
    )
    names = literal_table(
        statistics.sparkSession,
        [(column_no, *column) for column_no, column in enumerate(columns)],
        table_schema(column_no=INT, table_name=STRING, column_name=STRING),
    )
    return (
        names.join(statistics, "column_no", "left")
        .fillna(0, _STATISTICS)
        .drop("column_no")
    )


def approx_heavy_hitters(
    table: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Return values found in at least ``share`` of a column's non-null rows, with estimated counts.

    Builds a fixed-size frequency sketch per column in one pass, without shuffling keys. The sketch
    error is under 5% of ``share`` and the threshold is 10% below ``share``, so there are no false
    negatives, but values slightly below ``share`` may be reported.
    """
    threshold = 0.9 * share
    # Request one more item than can reach the threshold, because the sketch also counts null.
    top_k = math.ceil(1 / threshold) + 1
    capacity = math.ceil(100 / share)
    values = array(*(col(name).cast("string") for name in columns))
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(part, {capacity}), {top_k}) AS top"
    )
    return (
        table.select(
            posexplode(values), (spark_partition_id() % MERGE_LANES).alias("lane")
        )
        .groupBy("pos", "lane")
        .agg(
            count("col").alias("n"),
            expr(f"approx_top_k_accumulate(col, {capacity}) AS part"),
        )
        .groupBy(lit(list(columns))[col("pos")].alias("column_name"))
        .agg(F.sum("n").alias("known_rows"), expr(top_k_expr))
        .select("column_name", "known_rows", inline("top"))
        .filter(
            col("item").isNotNull() & (col("count") >= col("known_rows") * threshold)
        )
        .selectExpr("column_name", "item AS key_value", "count AS rows_estimate")
    )
