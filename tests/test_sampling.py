"""Tests for uniformity, size guarantees and reproducibility of samples, shuffles and cohorts."""

import math
from collections import Counter

import numpy as np
import pytest

from caremarts.feeds import jobs
from caremarts.operators.sampling import drop_fraction, sample_exact, shuffle_rows
from caremarts.raw import RawTables
from tests.comparison import assert_rows, query


def _assert_count_close(count, expected):
    assert abs(count - expected) <= 5 * math.sqrt(expected) + 2


def _assert_uniform(sampled_ids, all_ids, fraction):
    for decile in np.array_split(sorted(all_ids), 10):
        _assert_count_close(
            len(sampled_ids & set(decile.tolist())), fraction * len(decile)
        )


def test_shuffle_is_an_uncorrelated_permutation(spark, medium_dir):
    rows = jobs.shuffle_rows(spark, medium_dir).collect()
    assert sorted(row.row_no for row in rows) == list(range(1, len(rows) + 1))
    assert Counter(row[1:] for row in rows) == Counter(
        query(medium_dir, "FROM encounters")
    )
    positions = [row.row_no for row in sorted(rows, key=lambda row: row.encounter_id)]
    assert abs(np.corrcoef(positions, range(len(rows)))[0, 1]) < 5 / math.sqrt(
        len(rows)
    )


def test_shuffle_distributes_duplicates_uniformly_and_depends_only_on_seed(
    spark, awkward_dir
):
    encounters_df = RawTables(spark, awkward_dir)["encounters"]

    def run_shuffle(df, seed):
        return sorted(
            shuffle_rows(df, "encounter_id", seed, copies_per_task=16).collect()
        )

    rows = run_shuffle(encounters_df, 1)
    assert_rows(encounters_df, [row[1:] for row in rows])
    assert (
        rows
        == run_shuffle(encounters_df.repartition(5), 1)
        != run_shuffle(encounters_df, 2)
    )
    dup_positions = {row.row_no for row in rows if row.encounter_id == 5}
    _assert_uniform(
        dup_positions, range(1, len(rows) + 1), len(dup_positions) / len(rows)
    )


@pytest.mark.parametrize("data_dir", ["medium_dir", "awkward_dir"], indirect=True)
def test_audit_sample_has_exact_size_and_is_uniform(spark, data_dir):
    encounters = set(query(data_dir, "FROM encounters"))
    sample = [tuple(row) for row in jobs.sample_exact(spark, data_dir).collect()]
    assert len(sample) == len(encounters & set(sample)) == len(encounters) // 50
    _assert_uniform({row[0] for row in sample}, [row[0] for row in encounters], 0.02)


@pytest.mark.parametrize(
    ("rows", "fraction", "wanted"),
    [
        (49, 0.02, 0),
        (50, 0.02, 1),
        (100, 0.29, 29),
        (7, 1.0, 7),
        (100_000, 0.333, 33_300),
    ],
)
def test_sample_size_is_rounded_down_exactly(spark, rows, fraction, wanted):
    assert (
        sample_exact(spark.range(rows), "id", fraction, 1).distinct().count() == wanted
    )


@pytest.mark.parametrize("draw", [sample_exact, drop_fraction])
def test_sampling_depends_on_seed_not_partitioning(spark, draw):
    def sample_ids(num_partitions, seed):
        return set(
            draw(
                spark.range(500).repartition(num_partitions), "id", 0.2, seed
            ).collect()
        )

    assert sample_ids(1, seed=1) == sample_ids(7, seed=1) != sample_ids(7, seed=2)


@pytest.mark.parametrize("data_dir", ["medium_dir", "awkward_dir"], indirect=True)
def test_dropped_claims_are_uniformly_distributed(spark, data_dir):
    claims = set(query(data_dir, "FROM claims"))
    retained = {tuple(row) for row in jobs.drop_fraction(spark, data_dir).collect()}
    assert retained < claims
    _assert_count_close(len(claims - retained), 0.05 * len(claims))
    _assert_uniform(
        {row[0] for row in claims - retained}, [row[0] for row in claims], 0.05
    )


def test_cohorts_and_groups_are_independent(spark, medium_dir):
    counts = Counter(row[1:] for row in jobs.assign_cohort(spark, medium_dir).collect())
    assert len(counts) == 8
    for (cohort, _), count in counts.items():
        _assert_count_close(
            count, counts.total() * {"outreach": 0.15, "control": 0.85}[cohort] / 4
        )
