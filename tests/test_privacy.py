"""Tests for the data that the research release and purge jobs persist, beyond what they return."""

from datetime import date

import pytest

from caremarts.definitions import get_definition_sql
from caremarts.privacy import jobs, retention
from caremarts.sources.zones import Zone, get_zones
from tests.comparison import assert_matches_sql, assert_rows, query
from tests.tables import claim, patient, stay, write_tables


def test_reidentification_requires_token_map(spark, tmp_path):
    patients = [patient(key, state="QA" if key < 5 else "QB") for key in range(10)]
    encounters = [stay(100 + key, key % 9, "2024-01-01", None) for key in range(18)]
    data_dir = write_tables(tmp_path, patients=patients, encounters=encounters)
    release_df = jobs.research_release(
        spark, data_dir, data_dir, token_map_dir=f"{data_dir}/safe"
    )
    assert_rows(spark.read.parquet(f"{data_dir}/research_release"), release_df)
    assert_rows(release_df.groupBy("state").count(), [("QA", 10), (None, 8)])

    token_map_df = spark.read.parquet(f"{data_dir}/safe/research_token_map")
    token_to_id = {token: key for token, _, key in token_map_df.collect()}
    resolved = {
        (token_to_id[row.stay_token], token_to_id[row.patient_token])
        for row in release_df.collect()
    }
    assert resolved == {row[:2] for row in encounters}
    # Dummy secret for testing only.
    other_release_df = jobs.research_release(spark, data_dir, secret="another study")
    assert not token_to_id.keys() & {
        token for row in other_release_df.collect() for token in row[:2]
    }


def test_purge_retains_patients_with_pending_claim_or_open_stay(spark, tmp_path):
    encounters = [stay(key, key, None, "2024-06-30") for key in (2, 3, 4)]
    encounters += [stay(5, 4, None, ""), stay(6, 6, None, "2024-07-01")]
    claims = [claim(1, 2, 10, status="Paid"), claim(2, 3, 10)]
    data_dir = write_tables(
        tmp_path, encounters=encounters, claims=claims, patients=[patient(9)]
    )
    assert_rows(
        jobs.purge_inactive_patients(spark, data_dir),
        [("encounters", 2), ("claims", 1)],
    )


def test_restarted_purge_deletes_only_expired_records(
    spark, small_dir, tmp_path, monkeypatch
):
    original_replace = Zone.replace
    written_tables = []

    def interrupt_during_purge(zone, name, df, **metrics):
        written_tables.append(name)
        if written_tables.count("diagnoses") == 2:
            raise InterruptedError("stopped on purpose")
        return original_replace(zone, name, df, **metrics)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Zone, "replace", interrupt_during_purge)
        jobs.purge_inactive_patients(spark, small_dir, str(tmp_path))
    purge_log_df = jobs.purge_inactive_patients(spark, small_dir, str(tmp_path))
    assert_matches_sql(
        purge_log_df, small_dir, get_definition_sql("purge_inactive_patients")
    )

    staging, curated = get_zones(spark, str(tmp_path))
    for name, key in retention.PRIMARY_KEYS.items():
        purged_ids_sql = (
            f"SELECT row_id FROM purge_inactive_patients WHERE table_name = '{name}'"
        )
        retained_ids = query(
            small_dir, f"SELECT {key} FROM {name} EXCEPT {purged_ids_sql}"
        )
        assert query(small_dir, purged_ids_sql)
        assert_rows(staging.table(name).select(key), retained_ids)
    encounter_ids_df = staging.table("encounters").select("encounter_id")
    assert_rows(
        curated.table("readmission_risk").select("encounter_id"), encounter_ids_df
    )
    assert retention.purge_expired_records(
        staging, date(2024, 7, 1), f"{tmp_path}/second_log"
    ).isEmpty()
