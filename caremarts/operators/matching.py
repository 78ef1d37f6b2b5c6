"""One-to-one case-control matching that maximizes the number of pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from caremarts.functions.arrays import prefix_scan
from caremarts.operators.joins import lookup
from caremarts.operators.ordering import Ordering
from caremarts.sources.scratch import materialize


def match_within_caliper(
    units: DataFrame, strata: Sequence[str], caliper: int
) -> DataFrame:
    """Return a maximum matching of ``case_id`` to ``control_id`` with values within ``caliper``.

    ``units`` has a unique ``id``, ``is_case``, the ``strata`` a pair must share, and an integer
    ``value`` from a bounded range, such as a day. Greedily assigning each case, in ascending order,
    the lowest eligible unmatched control is optimal. This is computed from counts per value, so no
    task processes more rows of a stratum than there are values; the units are then joined by rank.
    """
    ordering = Ordering([*strata, "is_case"], ["value", "id"], row_id="id")
    ranked = materialize(
        ordering.with_position(units["id", "is_case", "value", *strata], "rank")
    )
    control_ranges = _compute_control_ranges(ranked, strata, caliper)
    cases = (
        lookup(ranked.filter("is_case"), control_ranges, [*strata, "value"], "inner")
        .withColumn("rank", expr("passed + rank - cases_before"))
        .filter("rank <= last")
        .selectExpr("id AS case_id", *strata, "rank")
    )
    controls = ranked.filter("NOT is_case").selectExpr(
        "id AS control_id", *strata, "rank"
    )
    return lookup(cases, controls, [*strata, "rank"], "inner").select(
        "case_id", "control_id"
    )


def _compute_control_ranges(
    units: DataFrame, strata: Sequence[str], caliper: int
) -> DataFrame:
    """Compute the range of control ranks ``(passed, last]`` available to the cases at each value.

    These cases advance the count p of matched or skipped controls to ``min(max(p + cases, floor),
    last)``. Steps of that form are closed under composition, so a prefix scan yields every p.
    """
    by_value = Window.partitionBy(*strata).orderBy("value")

    def cumulative_sum(count_col: str, offset: int) -> Column:
        total = F.sum(count_col).over(
            by_value.rangeBetween(Window.unboundedPreceding, offset)
        )
        return coalesce(total, lit(0))

    def compose_steps(first: Column, second: Column) -> Column:
        def advance(count: Column) -> Column:
            return least(greatest(count + second.cases, second.floor), second.last)

        cases = (first.cases + second.cases).alias("cases")
        return struct(
            cases,
            advance(first.floor).alias("floor"),
            advance(first.last).alias("last"),
        )

    value_counts = (
        units.groupBy(*strata, "value")
        .agg(
            count_if("is_case").alias("cases"),
            expr("count_if(NOT is_case) AS controls"),
        )
        .withColumns(
            {
                "cases_before": cumulative_sum("cases", -1),
                "too_low": cumulative_sum("controls", -caliper - 1),
                "last": cumulative_sum("controls", caliper),
            }
        )
        .filter("cases > 0")
    )
    steps = expr(
        "transform(listed, v -> struct(v.cases, v.too_low + v.cases AS floor, v.last))"
    )
    sorted_counts = "sort_array(collect_list(struct(value, cases, cases_before, too_low, last))) AS listed"
    previous_offset = "least(get(scanned, at - 1).floor, get(scanned, at - 1).last)"
    control_range = f"struct(v.value, v.cases_before, v.last, greatest(v.too_low, {previous_offset}) AS passed)"
    return (
        value_counts.groupBy(*strata)
        .agg(expr(sorted_counts))
        .withColumn("scanned", explode(array(prefix_scan(steps, compose_steps))))
        .selectExpr(*strata, f"inline(transform(listed, (v, at) -> {control_range}))")
    )
