"""Sort-based exact deduplication on full content, using only built-in Spark functions.

Texts are range-partitioned on sampled bounds into roughly equal row counts. Spark's external sort
makes duplicates adjacent within a range, and each text is compared in full with the previous one.

A range bound consists of a row's leading bytes, a digest of its text and a hash of its id. This
keeps bounds short regardless of text length, avoids skew from common prefixes, and spreads a large
duplicate group over several ranges. Such groups are also aggregated across ranges, with map-side
partial aggregation comparing and combining their rows before the shuffle.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lag,
    left,
    lit,
    lower,
    regexp_replace,
    rpad,
    sha2,
    split,
    struct,
    substring,
    trim,
    when,
    xxhash64,
)

from caremarts.functions.arrays import count_below, let
from caremarts.llm.corpus import pack_row
from caremarts.session import get_shuffle_partitions

Normalizer = Callable[[Column], Column]
KeepStrategy = Literal["smallest", "largest"]

# These limits cap the query plan size. Beyond them, ranges grow and their sorts spill to disk.
MAX_RANGES = 30_000
_SAMPLES_PER_RANGE = 32
_LEADING_BYTES, _DIGEST_DIGITS = 12, 32
_CONTENT_DIGITS = 2 * _LEADING_BYTES + _DIGEST_DIGITS


def unchanged(text: Column) -> Column:
    """Return the text as is, so that only identical texts match."""
    return text


def fold_case_and_space(text: Column) -> Column:
    """Lowercase the text, then collapse and trim whitespace."""
    return trim(regexp_replace(lower(text), r"\s+", " "))


def mark_exact_duplicates(
    docs: DataFrame, normalize: Normalizer = unchanged, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` for each group of rows with the same ``text``.

    The row with the smallest or largest ``doc_id`` is kept, with null ids ranked last. On a tie,
    such as fully duplicate rows, exactly one row is kept. Null text is treated as empty, and texts
    are compared in full regardless of length. Empty input yields empty output. The three output
    columns are overwritten if they exist, and all others are preserved.
    """
    marked = _mark_duplicate_rows(docs, normalize, keep)
    marker_columns = marked.columns[1:]
    return marked.withColumn("row", col("row").dropFields(*marker_columns)).select(
        "row.*", *marker_columns
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer = unchanged, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return the rows kept by :func:`mark_exact_duplicates`, with the same columns as ``docs``."""
    return _mark_duplicate_rows(docs, normalize, keep).filter("kept").select("row.*")


def _mark_duplicate_rows(
    docs: DataFrame, normalize: Normalizer, keep: KeepStrategy
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    content = normalize(coalesce(col("row.text").cast("string"), lit(""))).cast(
        "binary"
    )
    packed_df = docs.select(pack_row(docs).alias("row"))
    range_bounds = _sample_range_bounds(packed_df, _range_key(content))
    bucketed_df = packed_df.withColumn("key", _range_key(content)).select(
        "row",
        left("key", lit(_CONTENT_DIGITS)).alias("content_key"),
        count_below(range_bounds, col("key")).alias("range"),
    )

    def matches_range_bound(key: Column) -> Column:
        return get(range_bounds, count_below(range_bounds, key)).startswith(key)

    boundary_rows = bucketed_df.filter(let(col("content_key"), matches_range_bound))
    boundary_groups = _aggregate_duplicate_groups(
        boundary_rows.withColumn("content", content), keep
    )
    # Each boundary group contains a range bound, so fewer than MAX_RANGES small rows are broadcast.
    marked = _with_duplicate_runs(bucketed_df, content, keep).join(
        broadcast(boundary_groups), "content_key", "left"
    )
    return marked.selectExpr(
        "row",
        "coalesce(whole_keep_id, keep_id) AS keep_id",
        "coalesce(whole_size, group_size) AS group_size",
        "is_head AND coalesce(keep_range, range) = range AS kept",
    )


def _range_key(content: Column) -> Column:
    def build_content_key(value: Column) -> Column:
        prefix = rpad(
            F.hex(substring(value, 1, _LEADING_BYTES)), 2 * _LEADING_BYTES, "0"
        )
        return concat(prefix, left(sha2(value, 256), lit(_DIGEST_DIGITS)))

    return concat(let(content, build_content_key), F.hex(xxhash64("row.doc_id")))


def _sample_range_bounds(df: DataFrame, key: Column) -> Column:
    """Sample range bounds for one range per shuffle partition, as a sorted constant array."""
    num_ranges = min(get_shuffle_partitions(df.sparkSession), MAX_RANGES)
    sample_size = num_ranges * _SAMPLES_PER_RANGE
    sample = df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0)
    keys = sorted(row[0] for row in sample.select(key).collect())
    bounds = (
        {keys[len(keys) * i // num_ranges] for i in range(1, num_ranges)}
        if keys
        else ()
    )
    return array_remove(split(lit(",".join(sorted(bounds))), ","), "")


def _with_duplicate_runs(
    bucketed_df: DataFrame, content: Column, keep: KeepStrategy
) -> DataFrame:
    """Sort each range and add the size and retained id of each run of consecutive duplicates."""
    doc_id = col("doc_id")
    id_order = (
        doc_id.asc_nulls_last() if keep == "smallest" else doc_id.desc_nulls_last()
    )
    range_window = Window.partitionBy("range").orderBy("content", id_order)
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_window = Window.partitionBy("range", "run")
    # Derive the content after repartitioning so that each text is shuffled only once.
    return (
        bucketed_df.repartitionById(
            get_shuffle_partitions(bucketed_df.sparkSession), "range"
        )
        .withColumns({"content": content, "doc_id": col("row.doc_id")})
        .withColumn(
            "is_head", ~col("content").eqNullSafe(lag("content").over(range_window))
        )
        .withColumn("run", count_if("is_head").over(cumulative_window))
        .withColumns(
            {
                "keep_id": F.max(when(col("is_head"), doc_id)).over(run_window),
                "group_size": count("*").over(run_window),
            }
        )
    )


def _aggregate_duplicate_groups(df: DataFrame, keep: KeepStrategy) -> DataFrame:
    """Group by ``content`` and return each group's size and its retained row's id and range."""
    doc_id = col("row.doc_id")
    candidate = struct(doc_id.isNull() == lit(keep == "smallest"), doc_id, "range")
    best_candidate = F.min(candidate) if keep == "smallest" else F.max(candidate)
    groups = df.groupBy("content_key", "content")
    return groups.agg(
        best_candidate.alias("best"), count("*").alias("whole_size")
    ).selectExpr(
        "content_key",
        "best.doc_id AS whole_keep_id",
        "best.range AS keep_range",
        "whole_size",
    )
