"""Joins that keep tasks balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count_if, expr

from caremarts.session import get_shuffle_partitions
from caremarts.sources.scratch import materialize


def lookup(
    facts: DataFrame, details: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to ``details``, which has one or a few rows per key, with null-safe equality.

    No broadcast is forced; Spark broadcasts a side only if it is below the size threshold.
    Otherwise adaptive query execution (AQE) splits skewed partitions across tasks. This requires
    both sides to come directly from a shuffle, which is not the case in a plain join when
    ``details`` was just grouped by the same keys. A null-safe join partitions its inputs
    differently from a ``groupBy``, so it always meets that requirement.
    """
    key_aliases = {key: f"_details_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return facts.join(details.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def filter_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter ``table``, which has one or a few rows per ``key``, to the keys present in ``batch``.

    Use this before an outer join from a small batch to a large table. The outer join alone has to
    shuffle the table, whereas this semi join lets Spark broadcast the keys of a small batch.
    """
    return table.join(batch.select(key).distinct(), key, "left_semi")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    row_ids: tuple[str, str],
    how: str = "inner",
    tile_rows: int = 256,
) -> DataFrame:
    """Run a many-to-many ``inner`` or ``left`` join, salting hot keys on both sides.

    AQE detects skew from input sizes, so it misses joins whose output explodes. Here the pairs of
    a hot key are split into tiles of about ``tile_rows`` by ``tile_rows``, by a hash of each side's
    column in ``row_ids``, and the tiles are spread across partitions. Null keys never match.
    """
    tagged_keys = left.selectExpr(*keys, "true AS _is_left").union(
        right.selectExpr(*keys, "false")
    )
    grid_sizes = tagged_keys.groupBy(*keys).agg(
        ceil(count_if("_is_left") / tile_rows).alias("_rows"),
        ceil(count_if(~col("_is_left")) / tile_rows).alias("_columns"),
    )
    hot_keys = materialize(grid_sizes.filter("_rows * _columns > 1"))
    tile_keys = [*keys, "_row", "_column"]

    def salt_and_repartition(
        df: DataFrame, row_id: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        salted = lookup(df, hot_keys, keys).selectExpr(
            "* EXCEPT (_rows, _columns)",
            f"pmod(xxhash64(`{row_id}`), coalesce({salt_col}s, 1)) AS {salt_col}",
            f"explode(sequence(0, coalesce({replica_col}s, 1) - 1)) AS {replica_col}",
        )
        return salted.repartition(get_shuffle_partitions(df.sparkSession), *tile_keys)

    left_id, right_id = row_ids
    joined = salt_and_repartition(left, left_id, "_row", "_column").join(
        salt_and_repartition(right, right_id, "_column", "_row"), tile_keys, how
    )
    return joined.drop("_row", "_column")
