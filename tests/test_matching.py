"""Tests comparing case-control matching with an augmenting-path reference implementation."""

import random

import pytest

from caremarts.clinical.jobs import aftercare_matched_cohort
from caremarts.operators.matching import match_within_caliper
from tests.brute_force import group_into_sets, max_matching_size
from tests.comparison import query
from tests.tables import create_df


def _assert_maximum_matching(pairs, candidate_pairs):
    assert set(pairs) <= set(candidate_pairs)
    assert all(len(set(side)) == len(pairs) for side in zip(*pairs))
    assert len(pairs) == max_matching_size(group_into_sets(candidate_pairs)) > 0


@pytest.mark.parametrize("caliper", [0, 3])
def test_match_within_caliper_finds_maximum_matching(spark, caliper):
    rng = random.Random(1)
    units = [
        (
            key,
            rng.random() < 0.45,
            rng.choice([None, *"abcdefgh"]),
            round(rng.gauss(0, 25)),
        )
        for key in range(900)
    ]
    candidate_pairs = [
        (case_id, control_id)
        for case_id, is_case, stratum, value in units
        for control_id, other_is_case, other_stratum, other_value in units
        if is_case and not other_is_case and stratum == other_stratum
        if abs(value - other_value) <= caliper
    ]
    units_df = create_df(
        spark, units, "id long, is_case boolean, stratum string, value long"
    )
    _assert_maximum_matching(
        match_within_caliper(units_df, ["stratum"], caliper).collect(), candidate_pairs
    )


def test_matches_large_skewed_stratum_without_join_explosion(spark):
    units_df = spark.range(200_000).selectExpr(
        "id",
        "id % 2 = 0 AS is_case",
        "0 AS stratum",
        "if(id < 150000, 0, id DIV 2) AS value",
    )
    pairs_df = match_within_caliper(units_df, ["stratum"], 1)
    assert pairs_df.selectExpr("count(*)", "count(DISTINCT control_id)").first() == (
        100_000,
        100_000,
    )


def test_aftercare_cohort_is_maximum_matching_with_correct_outcomes(
    spark, medium_dir, caplog
):
    candidates = query(
        medium_dir,
        """WITH firsts AS (
            SELECT * FROM stays WHERE discharge_date IS NOT NULL QUALIFY
            row_number() OVER (PARTITION BY patient_id ORDER BY discharge_date, encounter_id) = 1
        ), eligible AS (
            SELECT *, EXISTS (
                SELECT 1 FROM stays s WHERE s.patient_id = f.patient_id
                AND s.encounter_id != f.encounter_id
                AND s.admission_date - f.discharge_date BETWEEN 1 AND 30
            ) AS readmitted
            FROM firsts f JOIN main_codes USING (encounter_id) JOIN patients USING (patient_id)
            WHERE discharge_date <= (SELECT max(admission_date) - 30 FROM stays)
        )
        SELECT a.encounter_id, b.encounter_id, a.readmitted, b.readmitted
        FROM eligible a JOIN eligible b USING (main_code)
        WHERE a.discharge_disposition IN ('Skilled Nursing Facility', 'Rehab')
            AND b.discharge_disposition = 'Home' AND abs(a.date_of_birth - b.date_of_birth) <= 1826
            AND a.admission_type IS NOT DISTINCT FROM b.admission_type""",
    )
    with caplog.at_level("INFO", "caremarts"):
        cohort = aftercare_matched_cohort(spark, medium_dir).collect()
    assert set(cohort) <= set(candidates)
    _assert_maximum_matching(
        [row[:2] for row in cohort], [row[:2] for row in candidates]
    )
    assert f"'matched_cases': {len(cohort)}" in caplog.text
