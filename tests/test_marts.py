"""Tests for the readmission, cost and length-of-stay marts, using hand-computed results."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from caremarts.clinical.jobs import stays_as_of
from caremarts.functions.money import CLAIM_TOTALS
from caremarts.marts.coding import (
    claims_with_diagnosis,
    cost_mart_detail,
    filter_primary_diagnoses,
)
from caremarts.marts.costs import COST_KEYS, claims_cost_summary
from caremarts.marts.lengths import los_by_diagnosis
from caremarts.marts.readmissions import readmission_risk
from caremarts.raw import RawTables
from caremarts.schemas import DIAGNOSES, ENCOUNTERS
from caremarts.staging.cleaning import clean_encounters
from tests.comparison import assert_rows, max_partition_fraction
from tests.tables import claim, make_diagnosis, create_df, stay, write_tables


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    """Build raw tables where stay 2 is sent, coded and billed twice, 5 is open and 6 is uncoded."""
    encounters = [
        stay(1, 1, "2024-01-01", "2024-01-05"),
        stay(2, 1, "02/04/2024", "2024-02-06"),
        stay(2, 1, "02/04/2024", "2024-02-06"),
        stay(3, 1, "2024-03-08", "2024-03-08", "Elective"),
        stay(4, 2, "2024-01-10", "2024-01-20", "Urgent"),
        stay(5, 2, "2024-01-15", "", "Urgent"),
        stay(6, 2, "2024-01-25", "2024-01-28", "Urgent"),
        stay(8, 3, "2024-05-01", "2024-05-07", "Elective"),
        stay(7, 3, "2024-05-01", "2024-05-02"),
    ]
    primary_codes = [
        (1, "I"),
        (2, "I"),
        (3, "E"),
        (4, "J"),
        (5, "N"),
        (7, "I"),
        (8, "O"),
        (2, "J"),
    ]
    diagnoses = [
        make_diagnosis(key, *coding) for key, coding in enumerate(primary_codes, 1)
    ]
    diagnoses.append(make_diagnosis(0, 1, "E", "false"))
    claims = [
        claim(1, 1, 1000, 800, 700, "Paid"),
        claim(2, 2, 2000.5, 1200.25, 600.1, "Partially Paid"),
        claim(3, 3, 500, payer="Birch"),
        claim(4, 4, 3000, 0, 0, "Denied", "Cedar"),
        claim(5, 6, 750.25, 600, 540, "Paid", "Cedar"),
        claim(6, 7, 900),
        claim(7, 2, 4000, 3000, 2700, "Paid", "Birch"),
    ]
    data_dir = tmp_path_factory.mktemp("worked")
    write_tables(data_dir, encounters=encounters, diagnoses=diagnoses, claims=claims)
    return RawTables(spark, str(data_dir))


def test_readmission_risk(raw):
    risk_df = readmission_risk(raw.stays()).drop(
        "patient_id", "admission_date", "discharge_date"
    )
    expected = [
        (1, None, None, False),
        (2, date(2024, 1, 5), 30, True),
        (3, date(2024, 2, 6), 31, False),
        (4, None, None, False),
        (5, date(2024, 1, 20), -5, True),
        (6, None, None, False),
        (7, None, None, False),
        (8, date(2024, 5, 2), -1, True),
    ]
    assert_rows(risk_df, expected)


def test_readmission_window_and_min_gap_are_configurable(raw):
    flagged_df = readmission_risk(raw.stays(), days=31, min_gap=0).filter(
        "is_31_day_readmission"
    )
    assert_rows(flagged_df.select("encounter_id"), [(2,), (3,)])


def test_cost_summary_counts_claim_per_primary_diagnosis_unless_one_primary_is_set(raw):
    base_rows = [
        ("I", "Acorn", 3900.5, 2000.25, 1300.1),
        ("I", "Birch", 4000.0, 3000.0, 2700.0),
        ("J", "Cedar", 3000.0, 0.0, 0.0),
        ("E", "Birch", 500.0, None, None),
        (None, "Cedar", 750.25, 600.0, 540.0),
    ]
    fanout_rows = [
        ("J", "Acorn", 2000.5, 1200.25, 600.1),
        ("J", "Birch", 4000.0, 3000.0, 2700.0),
    ]
    for one_primary, expected in [(False, base_rows + fanout_rows), (True, base_rows)]:
        mart_df = claims_cost_summary(raw["claims"], raw["diagnoses"], one_primary)
        assert_rows(mart_df.drop("description"), expected)


def test_los_excludes_open_stays(raw):
    base_rows = [
        ("I", "Emergency", 2.3),
        ("J", "Urgent", 10.0),
        ("E", "Elective", 0.0),
        ("O", "Elective", 6.0),
        (None, "Urgent", 3.0),
    ]
    for one_primary, expected in [
        (False, [*base_rows, ("J", "Emergency", 2.0)]),
        (True, base_rows),
    ]:
        mart_df = los_by_diagnosis(raw.stays(), raw["diagnoses"], one_primary)
        assert_rows(mart_df.drop("description"), expected)


def test_mean_los_rounds_half_away_from_zero(spark):
    lengths = {
        "up": [2, 2, 2, 3],
        "down": [-2, -2, -2, -3],
        "inexact": [1] * 3 + [0] * 17,
    }
    cases = [
        (admission_type, days)
        for admission_type, values in lengths.items()
        for days in values
    ]
    encounters = [
        stay(key, 1, "2024-01-10", f"2024-01-{10 + days}", admission_type)
        for key, (admission_type, days) in enumerate(cases)
    ]
    stays_df = clean_encounters(create_df(spark, encounters, ENCOUNTERS))
    mart_df = los_by_diagnosis(stays_df, create_df(spark, [], DIAGNOSES)).drop(
        "icd10_code", "description"
    )
    assert_rows(mart_df, [("up", 2.3), ("down", -2.3), ("inexact", 0.2)])


def test_cost_summary_avoids_join_explosion_on_hot_key(spark):
    hot_key_df = spark.range(200_000).withColumn("encounter_id", lit(1))
    amount_exprs = [f"0.01 AS {name}_amount" for name in ("billed", "allowed", "paid")]
    claims_df = hot_key_df.selectExpr(
        "encounter_id", "'Acorn' AS insurance_provider", *amount_exprs
    )
    diagnoses_df = hot_key_df.selectExpr(
        "encounter_id", "'I' AS icd10_code", "'' AS description", "true AS is_primary"
    )
    assert_rows(
        claims_cost_summary(claims_df, diagnoses_df),
        [("I", "", "Acorn", 4e8, 4e8, 4e8)],
    )


def test_scans_use_predicate_pushdown_and_column_pruning(raw, capsys):
    filter_primary_diagnoses(raw["diagnoses"]).select("icd10_code").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(is_primary,true)" in plan
    assert "ReadSchema: struct<icd10_code:string,is_primary:string>" in plan

    readmission_risk(raw.stays()).explain("formatted")
    assert "discharge_disposition" not in capsys.readouterr().out


def test_claim_level_rows_reconcile_with_cost_mart(spark, data_dir):
    tables = [RawTables(spark, data_dir)[name] for name in ("claims", "diagnoses")]
    sum_exprs = [F.sum(amount).cast("double") for amount in CLAIM_TOTALS]
    for one_primary in (False, True):
        totals_df = (
            claims_with_diagnosis(*tables, one_primary)
            .groupBy(*COST_KEYS)
            .agg(*sum_exprs)
        )
        assert_rows(totals_df, claims_cost_summary(*tables, one_primary))


def test_cost_mart_detail_spreads_skewed_join_across_partitions(spark):
    skewed_df = spark.range(2001, numPartitions=1).selectExpr(
        "id", "id DIV 2000 AS encounter_id"
    )
    diagnoses_df = skewed_df.filter("id < 1500").selectExpr(
        "id AS diagnosis_id", "encounter_id", "'I' AS icd10_code", "'' AS description"
    )
    claims_df = skewed_df.withColumnRenamed("id", "claim_id")
    detail_df = cost_mart_detail(
        claims_df, diagnoses_df.withColumn("is_primary", lit("true"))
    )
    assert detail_df.count() == detail_df.distinct().count() == 2000 * 1500 + 1
    assert max_partition_fraction(detail_df) < 0.3


def test_cost_mart_shuffles_claims_once(raw, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    claims_cost_summary(raw["claims"], raw["diagnoses"]).explain()
    assert capsys.readouterr().out.count("Exchange") == 3


def test_stays_as_of_filters_before_deduplicating(raw, capsys):
    stays_as_of(raw.spark, raw.data_dir).explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange") < plan.index("Filter") and "SortAggregate" not in plan
