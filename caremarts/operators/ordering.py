"""``lag``, ``lead`` and ``row_number`` for groups that are too large for one task.

A plain window sends each group to one task, or the whole table if there are no keys. Here sampled
rows serve as cut points that range-partition large groups into slices, and the window runs per
slice. Cut points use the full sort key, so they handle skew at any level: on one key, on one day
of that key, or on nulls. Groups that the sample does not identify as large get no cut points and
are not split.

``order_by`` is ascending with nulls first and must be unique within each group. The input is
read more than once and must be deterministic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    get,
    lead,
    lit,
    row_number,
    shiftright,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from caremarts.functions.draws import keyed_hash
from caremarts.operators.joins import lookup
from caremarts.session import get_shuffle_partitions

# Limits on the cut points embedded in a query plan. Beyond them, slices grow in size, not number.
MAX_CUTS = 100_000
_SLICES_PER_PARTITION = 15

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Ordering:
    """A row ordering within the groups defined by ``keys``, or a global one if ``keys`` is empty.

    Setting ``row_id`` to a unique ``order_by`` column lets Spark push the sampling filter below
    any deduplication or join on that column. ``rows_per_slice`` is the minimum average slice size.
    """

    keys: Sequence[str]
    order_by: Sequence[str]
    row_id: str | None = None
    rows_per_slice: int = 2048

    def with_previous(self, df: DataFrame, **columns: str) -> DataFrame:
        """Add values from the previous row (``lag``), given as ``new_name="source_column"``."""
        return self._with_neighbor(df, columns, offset=-1)

    def with_next(self, df: DataFrame, **columns: str) -> DataFrame:
        """Add values from the next row (``lead``), given as ``new_name="source_column"``."""
        return self._with_neighbor(df, columns, offset=1)

    def with_position(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a consecutive, 1-based bigint row number within each group."""
        sliced = self._slice(df)
        if sliced is None:
            return df.withColumn(
                output_col, row_number().over(self._window()).cast("bigint")
            )
        # A group continues in the next slice if this slice's upper cut point belongs to the group.
        same_group = [f"`{key}` <=> _cut.`{key}`" for key in self.keys]
        group_continues = expr(" AND ".join(["_cut IS NOT NULL", *same_group]))
        numbered = _number_rows_across_slices(
            sliced, group_continues, self.keys, self.order_by, output_col
        )
        return numbered.select(*df.columns, output_col)

    def _with_neighbor(
        self, df: DataFrame, columns: Mapping[str, str], offset: int
    ) -> DataFrame:
        def shift_columns(window: WindowSpec) -> dict[str, Column]:
            return {
                name: lead(source, offset).over(window)
                for name, source in columns.items()
            }

        sliced = self._slice(df)
        if sliced is None:
            return df.withColumns(shift_columns(self._window()))

        # Duplicate each boundary row into the next slice so that every pair of adjacent rows
        # shares a slice. Keep only the copy whose slice contains the requested neighbor.
        copies_expr = "explode(if(_cut <=> _key, array(0, 1), array(0))) AS _copy"
        keep_condition = "_copy = 0" if offset < 0 else "_copy = 1 OR NOT _cut <=> _key"
        return (
            sliced.selectExpr("*", copies_expr)
            .withColumns(
                {"_slice": expr("_slice + _copy"), "_is_kept": expr(keep_condition)}
            )
            .withColumns(shift_columns(self._window("_slice")))
            .filter("_is_kept")
            .select(*df.columns, *columns)
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order_by)

    def _sort_key(self) -> Column:
        return struct(*self.keys, *self.order_by)

    def _slice(self, df: DataFrame) -> DataFrame | None:
        """Add each row's sort ``_key``, its ``_slice`` index and that slice's upper bound ``_cut``.

        Returns ``None`` if no group is large enough to split.
        """
        cut_points = self._sample_cuts(df)
        if not cut_points:
            return None
        sliced = df.withColumns({"_key": self._sort_key(), "_path": lit(0)})
        array_type = ArrayType(sliced.schema["_key"].dataType)

        def get_cut_point(index_col: str, candidates: list[str]) -> Column:
            array = from_json(
                lit(f"[{','.join(candidates)}]"), array_type, _LOSSLESS_JSON_OPTIONS
            )
            return get(array, col(index_col))

        # Unroll the binary search so that it runs as generated code. Each level of the search tree
        # appends one bit to the path, whose final value is the number of cut points before the row.
        for height in reversed(range(len(cut_points).bit_length())):
            level = cut_points[2**height - 1 :: 2 ** (height + 1)]
            branch_bit = when(get_cut_point("_path", level) < col("_key"), 1).otherwise(
                0
            )
            sliced = sliced.withColumn("_path", col("_path") * 2 + branch_bit)
        # The generator is an optimization barrier that stops Catalyst from inlining the search.
        sliced = sliced.withColumn("_slice", explode(F.array("_path")))
        return sliced.withColumn("_cut", get_cut_point("_slice", cut_points))

    def _sample_cuts(self, df: DataFrame) -> list[str]:
        """Return the sampled sort keys in order, as JSON, for groups sampled more than once."""
        row_hash = keyed_hash(
            "cut", 0, *([self.row_id] if self.row_id else self.order_by)
        )
        sample = (
            df.select(*self.keys, *self.order_by)
            .filter(row_hash % self.rows_per_slice == 0)
            .hint("rebalance")
            .orderBy(row_hash)
            .limit(_get_max_slices(df))
        )
        cut_points = expr("sort_array(flatten(collect_list(hits)))")
        return (
            sample.groupBy(*self.keys)
            .agg(collect_list(self._sort_key()).alias("hits"))
            .filter("size(hits) > 1")
            .agg(
                transform(
                    cut_points, lambda point: to_json(point, _LOSSLESS_JSON_OPTIONS)
                )
            )
            .first()[0]
        )


def _get_max_slices(df: DataFrame) -> int:
    """Return a slice limit high enough to balance load across the shuffle partitions."""
    return min(
        _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), MAX_CUTS
    )


def _number_rows_across_slices(
    sliced: DataFrame,
    group_continues: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Number rows within each ``_slice``, offset by the group's row count in earlier slices."""
    slice_sizes = sliced.filter(group_continues).groupBy(*keys, "_slice").count()
    by_slice = Window.partitionBy(*keys).orderBy("_slice")
    offsets = slice_sizes.select(
        *keys,
        F.sum("count").over(by_slice).alias("_offset"),
        coalesce(lead("_slice").over(by_slice), col("_slice") + 1).alias("_slice"),
    )
    row_no = row_number().over(Window.partitionBy(*keys, "_slice").orderBy(*order_by))
    # There is one offset per slice boundary, so at most MAX_CUTS rows are broadcast.
    with_offsets = lookup(sliced, broadcast(offsets), [*keys, "_slice"])
    return with_offsets.withColumn(output_col, coalesce("_offset", lit(0)) + row_no)


def assign_dense_ids(
    df: DataFrame, order_by: Sequence[str], output_col: str, row_id: str | None = None
) -> DataFrame:
    """Number all rows from 1 to N in the given order, without a single-partition sort."""
    return Ordering([], order_by, row_id).with_position(df, output_col)


def assign_random_ids(
    df: DataFrame, id_cols: Sequence[str], output_col: str, seed: int
) -> DataFrame:
    """Number all rows from 1 to N in a pseudorandom order given by a seeded hash of ``id_cols``.

    Hashes are uniformly distributed, so their leading bits give balanced slices without sampling.
    """
    slice_bits = _get_max_slices(df).bit_length() - 1
    hashed = df.withColumn("_draw", keyed_hash("shuffle", seed, *id_cols))
    sliced = hashed.withColumn("_slice", shiftright("_draw", 64 - slice_bits))
    numbered = _number_rows_across_slices(
        sliced, lit(True), [], ["_draw", *id_cols], output_col
    )
    return numbered.select(*df.columns, output_col)


def first_rows(df: DataFrame, order_by: Sequence[str], count: int = 5) -> DataFrame:
    """Return the first ``count`` rows in the given order, numbered from 1 in ``row_no``."""
    row_no = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(count).select(row_no.alias("row_no"), "*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``rank_no``.

    For counts up to 1,000, Spark also applies the limit in each map task, so large groups are
    reduced before the shuffle.
    """
    rank_no = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank_no).filter(col("rank_no") <= count)
