"""Tests for row, ordering, join and quantile operators against naive implementations."""

import math
import random
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, lead, row_number

from caremarts.operators import ordering
from caremarts.operators.joins import lookup
from caremarts.operators.ordering import Ordering
from caremarts.operators.quantiles import exact_quantiles
from caremarts.operators.rows import (
    dedup_by_key,
    mask_when,
    repeat_rows,
    diff_snapshots,
)
from caremarts.quality import profiles
from tests.comparison import assert_rows
from tests.tables import create_df


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events with a hot key, null keys, null timestamps and microsecond ties."""
    choice = random.Random(1).choice
    times = [None, None, datetime(1, 1, 1), datetime(9999, 12, 31)]
    times += [
        datetime(2025, 3, 30, 2, 30) + timedelta(microseconds=offset)
        for offset in range(3)
    ]
    keys = (
        ["hot"] * 30 + [None] * 10 + ["😀", "ｚ"] * 4 + [f"cold{i}" for i in range(40)]
    )
    rows = [
        (choice(keys), choice(times), i, choice([None, i])) for i in range(-300, 300)
    ]
    return create_df(
        spark, rows, "key string, time timestamp_ntz, id bigint, value bigint"
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "global"])
@pytest.mark.parametrize("rows_per_slice", [1, 7, 10**9])
def test_sliced_windows_match_native_windows(events, settings, keys, rows_per_slice):
    settings({"spark.sql.shuffle.partitions": "64"})
    order = Ordering(keys, ["time", "id"], "id", rows_per_slice)
    window = Window.partitionBy(*keys).orderBy("time", "id")
    for sliced_df, window_expr in [
        (order.with_previous(events, other="value"), lag("value")),
        (order.with_next(events, other="value"), lead("value")),
        (order.with_position(events, "other"), row_number()),
    ]:
        assert_rows(sliced_df, events.withColumn("other", window_expr.over(window)))


def test_single_day_hot_key_is_sliced_within_max_cuts(spark, settings, monkeypatch):
    settings({"spark.sql.shuffle.partitions": "64"})
    monkeypatch.setattr(ordering, "MAX_CUTS", 150)
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "0 AS day", "id"
    )
    order = Ordering(["key"], ["day", "id"], "id", rows_per_slice=10)

    slice_sizes = (
        order._slice(df).filter("key = -1").groupBy("_slice").count().collect()
    )
    assert 25 < len(slice_sizes) <= 151
    assert max(size for _, size in slice_sizes) < 6_000
    is_mismatch = "NOT previous <=> if(key = -1 AND id > 0, id - 3, NULL)"
    assert order.with_previous(df, previous="id").filter(is_mismatch).isEmpty()


def test_lookup_allows_aqe_skew_join_against_aggregated_table(spark, settings, capsys):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    fact_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )
    joined_df = lookup(fact_df, fact_df.groupBy("key").count(), ["key"]).agg(
        F.sum("count"), F.max("id")
    )

    assert joined_df.collect()[0][0] == 30_000**2 + 30_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_lookup_matches_null_with_null_but_not_with_zero(spark):
    fact_df = create_df(spark, [(None,), (0,), (1,)], "key int")
    lookup_df = create_df(spark, [(None, "none"), (1, "one")], "key int, name string")
    assert_rows(
        lookup(fact_df, lookup_df, ["key"]), [(None, "none"), (0, None), (1, "one")]
    )


def test_exact_quantiles_match_sorted_list_quantiles(spark):
    rng = random.Random(2)
    sizes = {None: 500, "one": 1, "four": 4, "ten": 10}
    groups = {
        key: sorted(rng.choices(range(-50, 50), k=size)) for key, size in sizes.items()
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    quantiles = {"low": Fraction(1, 4), "high": Fraction(9, 10), "top": Fraction(1)}

    df = create_df(spark, rows, "key string, value int")
    bucket = floor(col("value") / 7)
    expected = [
        (
            key,
            len(values),
            *(values[math.ceil(len(values) * q) - 1] for q in quantiles.values()),
        )
        for key, values in groups.items()
    ]
    assert_rows(exact_quantiles(df, ["key"], "value", bucket, quantiles), expected)


def test_ordered_dedup_keeps_entire_latest_row(spark):
    df = create_df(
        spark,
        [(1, 1, "old"), (1, 2, None), (2, 1, "only")],
        "id int, v int, text string",
    )
    assert_rows(dedup_by_key(df, ["id"], ["v"]), [(1, 2, None), (2, 1, "only")])


def test_repeat_rows_skips_counts_below_one(spark):
    counts_df = create_df(spark, [(2,), (0,), (-1,), (None,)], "n int")
    assert_rows(repeat_rows(counts_df, col("n"), "copy"), [(2, 1), (2, 2)])


def test_mask_nulls_all_columns_when_condition_uses_masked_column(spark):
    df = create_df(spark, [(1, "a"), (2, "b"), (None, "c")], "n int, text string")
    masked_df = mask_when(df, col("n") > 1, ["n", "text"])
    assert_rows(masked_df, [(1, "a"), (None, None), (None, "c")])


def test_diff_snapshots_treats_nulls_as_equal(spark):
    old_df = create_df(spark, [(1, None), (2, "a"), (3, None)], "id int, text string")
    new_df = create_df(spark, [(1, None), (2, None), (4, None)], "id int, text string")
    expected = [(2, None, "update"), (3, None, "delete"), (4, None, "insert")]
    assert_rows(diff_snapshots(old_df, new_df, ["id"]), expected)


def test_final_sketch_merge_has_bounded_fan_in(spark, monkeypatch, capsys):
    monkeypatch.setattr(profiles, "MERGE_LANES", 4)
    df = spark.range(60_000, numPartitions=60).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    heavy_hitters_df = profiles.approx_heavy_hitters(df, ["key"])
    heavy_hitters_df.explain()
    plan = capsys.readouterr().out
    assert "SinglePartition" not in plan and "SPARK_PARTITION_ID() % 4" in plan
    assert plan.count("Exchange") == 2
    assert heavy_hitters_df.collect() == [("key", "-1", pytest.approx(20_000, abs=120))]
