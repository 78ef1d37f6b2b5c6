"""Tests for merges and mart refreshes with out-of-order, duplicate and interrupted batches."""

import pytest

from caremarts.definitions import get_definition_sql
from caremarts.incremental import jobs
from caremarts.incremental.merges import (
    StagedClaims,
    StagedEncounters,
    split_deliveries,
)
from caremarts.incremental.readmissions import ReadmissionMart
from caremarts.marts.readmissions import readmission_risk
from caremarts.raw import RawTables
from caremarts.schemas import ENCOUNTERS
from caremarts.staging.cleaning import stage_encounters, clean_encounters
from tests.comparison import assert_matches_sql, assert_rows, query
from tests.tables import (
    claim,
    make_claim_update,
    make_diagnosis,
    create_df,
    stay,
    stay_update,
    write_tables,
)


@pytest.fixture
def raw(spark, awkward_dir):
    return RawTables(spark, awkward_dir)


def _make_out_of_order_batches(updates_df):
    """Split updates into two overlapping batches and return the newer batch first."""
    return updates_df.filter("changed_at >= '2026-01-07'"), updates_df.filter(
        "changed_at <= '2026-01-08'"
    )


@pytest.mark.parametrize(
    ("table_type", "name"), [(StagedEncounters, "encounter"), (StagedClaims, "claim")]
)
def test_late_and_duplicate_updates_do_not_overwrite_newer_rows(
    spark, raw, tmp_path, table_type, name
):
    staged_table = table_type(spark, str(tmp_path))
    staged_table.start_from(
        stage_encounters(raw["encounters"]) if name == "encounter" else raw["claims"]
    )
    newer_df, older_df = _make_out_of_order_batches(raw[f"{name}_updates"])
    for batch_id, updates_df in [
        ("a", newer_df),
        ("b", older_df),
        ("a", newer_df),
        ("c", older_df),
    ]:
        staged_table.merge(batch_id, updates_df)
    assert_matches_sql(
        staged_table.read(), raw.data_dir, get_definition_sql(f"merge_{name}_updates")
    )


def test_rerun_skips_processed_updates_and_merges_new_ones(spark, tmp_path):
    first_stay = stay(1, 1, "2024-01-01", None)
    second_stay = stay(2, 1, "2024-02-01", None)
    updates = [
        stay_update(10, 1, second_stay),
        stay_update(20, 2, first_stay, is_cancelled=True),
    ]
    data_dir = write_tables(
        tmp_path, encounters=[first_stay], encounter_updates=updates
    )

    def merge_and_get_ids():
        return jobs.merge_encounter_updates(spark, data_dir, data_dir).select(
            "encounter_id"
        )

    def get_committed_versions():
        return set(tmp_path.glob("staging/_updates/encounters/*/*/_SUCCESS"))

    assert_rows(merge_and_get_ids(), [(2,)])
    initial_versions = get_committed_versions()
    initial_files = set(tmp_path.glob("staging/encounters/*"))
    assert_rows(merge_and_get_ids(), [(2,)])
    assert len(initial_versions) == 3 and get_committed_versions() == initial_versions
    assert set(tmp_path.glob("staging/encounters/*")) == initial_files

    write_tables(data_dir, encounter_updates=[stay_update(15, 3, first_stay)])
    assert_rows(merge_and_get_ids(), [(1,), (2,)])
    assert len(get_committed_versions()) == 4

    write_tables(
        data_dir, encounter_updates=[stay_update(30, 3, second_stay, is_cancelled=True)]
    )
    assert_rows(merge_and_get_ids(), [(1,)])
    assert len(get_committed_versions()) == 5
    assert_rows(
        spark.read.parquet(f"{data_dir}/staging/encounters").select("encounter_id"),
        [(1,)],
    )


def test_split_deliveries_covers_full_bigint_range(spark):
    ids = [(-(2**63),), (-1,), (0,), (2**63 - 1,)]
    batches = split_deliveries(create_df(spark, ids, "update_id bigint"), 3).values()
    assert [
        tuple(row) for batch_df in batches for row in sorted(batch_df.collect())
    ] == ids


def test_readmission_mart_matches_full_rebuild_after_interruption(
    spark, raw, tmp_path, stop_before_write
):
    mart = ReadmissionMart(spark, str(tmp_path))
    mart.start_from(raw.stays())
    newer_df, older_df = _make_out_of_order_batches(raw["encounter_updates"])
    stop_before_write("mart")
    with pytest.raises(InterruptedError):
        mart.merge("newer", newer_df)
    mart = ReadmissionMart(spark, str(tmp_path))
    assert_matches_sql(
        mart.read(), raw.data_dir, get_definition_sql("readmission_risk")
    )

    mart.merge("older", older_df)
    updated_df = create_df(
        spark, query(raw.data_dir, "FROM updated_encounters"), ENCOUNTERS
    )
    assert_rows(mart.read(), readmission_risk(clean_encounters(updated_df)))
    assert mart.merge("again", raw["encounter_updates"]).isEmpty()


def test_refresh_propagates_only_to_next_remaining_stay(spark, tmp_path):
    stays = [stay(day, 1, f"2024-01-{day}", f"2024-01-{day}") for day in range(11, 19)]
    updates = [
        stay_update(1, 1, stays[3], is_cancelled=True),
        stay_update(2, 1, stay(15, 2, None, "2024-01-15")),
    ]
    other_patient_stay = stay(30, 2, "2024-01-30", None)
    data_dir = write_tables(
        tmp_path, encounters=[*stays, other_patient_stay], encounter_updates=updates
    )

    changes_df = jobs.refresh_readmissions_incrementally(spark, data_dir)
    expected = [
        (14, 1, "delete"),
        (15, None, "update"),
        (16, 3, "update"),
        (30, 15, "update"),
    ]
    assert_rows(
        changes_df["encounter_id", "days_since_prev_discharge", "change_type"], expected
    )


def test_cost_refresh_fully_retracts_superseded_claims(spark, tmp_path):
    claims = [claim(1, 1, 10, 8, 6, "Paid"), claim(2, 1, 20, payer="Birch")]
    updates = [
        make_claim_update(1, 1, claim(1, 1, 10)),
        make_claim_update(2, 1, claim(2, 1, -10)),
    ]
    data_dir = write_tables(tmp_path, claims=claims, claim_updates=updates)
    mart_df = jobs.refresh_costs_incrementally(spark, data_dir, deliveries=1)
    assert_rows(mart_df, [(None, None, "Acorn", 0.0, None, None)])


def test_cost_refresh_reassigns_claims_to_late_arriving_diagnosis(spark, tmp_path):
    data_dir = write_tables(tmp_path, claims=[claim(1, 1, 10), claim(2, 1, 5)])
    uncoded_df = jobs.refresh_costs_incrementally(spark, data_dir, data_dir)
    assert_rows(uncoded_df.select("icd10_code", "total_billed"), [(None, 15.0)])

    claim_update = make_claim_update(1, 1, claim(1, 1, 30))
    write_tables(
        data_dir, diagnoses=[make_diagnosis(1, 1, "A1")], claim_updates=[claim_update]
    )
    coded_df = jobs.refresh_costs_incrementally(spark, data_dir, data_dir)
    assert_rows(coded_df.select("icd10_code", "total_billed"), [("A1", 35.0)])


def test_rerun_reports_only_changes_from_new_updates(spark, tmp_path):
    def make_update(update_id):
        return stay_update(update_id, 1, stay(update_id, update_id, "2024-01-01", None))

    for new_ids in ([10, 20], [30], [15, 40]):
        data_dir = write_tables(
            tmp_path, encounter_updates=list(map(make_update, new_ids))
        )
        changes_df = jobs.refresh_readmissions_incrementally(spark, data_dir, data_dir)
        assert_rows(
            changes_df["encounter_id", "change_type"],
            [(key, "insert") for key in new_ids],
        )
