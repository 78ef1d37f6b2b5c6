"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from caremarts.billing.jobs import approx_billed_percentiles
from caremarts.clinical.jobs import approx_distinct_patients
from caremarts.quality.jobs import approx_heavy_keys
from tests.comparison import query

# Sketches are exact on small inputs, so use the large version of the realistic dataset.
pytestmark = pytest.mark.parametrize(
    "data_dir", ["large_dir", "awkward_dir"], indirect=True
)


def test_percentiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    groups = query(
        data_dir,
        """SELECT insurance_provider, claim_status, list(billed_amount ORDER BY billed_amount)
        FROM claims WHERE billed_amount IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:] for row in approx_billed_percentiles(spark, data_dir).collect()
    }
    assert len(actual) == len(groups)
    for payer, status, amounts in groups:
        count, *estimates = actual[payer, status]
        assert count == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_distinct_patient_counts_are_within_five_percent(spark, data_dir):
    exact = query(
        data_dir,
        """SELECT icd10_code, year(admission_date), count(DISTINCT patient_id)
        FROM stays JOIN diagnoses USING (encounter_id)
        WHERE icd10_code IS NOT NULL AND admission_date IS NOT NULL
        GROUP BY CUBE (icd10_code, year(admission_date))""",
    )
    estimates = {
        row[:2]: row[2] for row in approx_distinct_patients(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(
        {row[:2]: row[2] for row in exact}, rel=0.05, abs=2
    )


def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    rows = approx_heavy_keys(spark, data_dir).collect()
    for table, column in [
        ("encounters", "patient_id"),
        ("encounters", "attending_provider_id"),
        ("diagnoses", "icd10_code"),
    ]:
        exact = dict(
            query(data_dir, f"SELECT {column}::TEXT, count(*) FROM {table} GROUP BY 1")
        )
        exact.pop(None, None)
        non_null_count = sum(exact.values())
        estimates = {key: count for name, key, count in rows if name == column}
        assert {
            key for key, count in exact.items() if count >= 0.01 * non_null_count
        } <= estimates.keys()
        for key, estimate in estimates.items():
            assert (
                exact[key] >= 0.008 * non_null_count
                and abs(estimate - exact[key]) <= 0.002 * non_null_count
            )
