"""Tests for zone refreshes, including CLI usage and recovery from interruptions."""

import json
import os

import pytest

from caremarts import cli
from caremarts.definitions import get_definition_sql
from caremarts.plans import jobs, refresh, updates
from caremarts.raw import RawTables
from caremarts.schemas import CSV_TABLES
from caremarts.sources.zones import Zone, get_zones
from tests.comparison import assert_matches_sql, assert_rows

MARTS = ["readmission_risk", "claims_cost_summary", "los_by_diagnosis"]

# Synthetic test data; no real people or records.
CSV_RECORDS = {
    "patients": ['1,Ana,Lund,1980-01-01,F,"1 Elm St, East",Town,QA,00501,Acorn'],
    "providers": ["PROV001,Kim,Ruiz,Heart,East,0012345678"],
    "encounters": ["1,1,01/01/2024,2024-01-04,Urgent,Home,PROV001"] * 2
    + ["2,1,2024-01-20,,Urgent,,PROV001"],
    "diagnoses": ['1,1,I1,"Condition, one",true'],
    "claims": ["1,1,1,100.5,,,Pending,Acorn"],
}


@pytest.fixture
def csv_dir(tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for name, records in CSV_RECORDS.items():
        lines = [",".join(CSV_TABLES[name].names), *records, ""]
        (raw_dir / f"{name}.csv").write_text("\r\n".join(lines))
    return raw_dir


@pytest.fixture
def zones(spark, tmp_path):
    return [
        Zone.private(spark, str(tmp_path / name)) for name in ("staging", "curated")
    ]


def _simulate_interruption(*_):
    raise InterruptedError("stopped on purpose")


def _assert_refreshed(staging, curated):
    assert_rows(staging.table("patients").select("zip_code"), [("00501",)])
    assert_rows(staging.table("providers").select("npi_number"), [("0012345678",)])
    flags_df = curated.table("readmission_risk").select(
        "encounter_id", "is_30_day_readmission"
    )
    assert_rows(flags_df, [(1, False), (2, True)])
    expected_costs = [("I1", "Condition, one", "Acorn", 100.5, None, None)]
    assert_rows(curated.table("claims_cost_summary"), expected_costs)
    assert_rows(
        curated.table("los_by_diagnosis"), [("I1", "Condition, one", "Urgent", 3.0)]
    )


def test_cli_passes_options_to_job(spark, small_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    cli.main(
        [
            "run",
            "first_rows",
            "--data-dir",
            small_dir,
            "--count",
            "2",
            "--save",
            output_dir,
        ]
    )
    assert spark.read.parquet(output_dir).count() == 2


def test_zones_accept_relative_paths(spark, csv_dir, tmp_path):
    zones = [
        Zone.private(spark, os.path.relpath(tmp_path / name))
        for name in ("in put", "out/")
    ]
    refresh.run_refresh(os.path.relpath(csv_dir), "csv", *zones)
    _assert_refreshed(*zones)


def test_restart_with_same_run_id_skips_completed_staging(csv_dir, zones, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "mean_lengths", _simulate_interruption)
        refresh.run_refresh(str(csv_dir), "csv", *zones, run_id="monday")

    monkeypatch.setattr(refresh, "run_staging", _simulate_interruption)
    refresh.run_refresh(str(csv_dir), "csv", *zones, run_id="monday")
    _assert_refreshed(*zones)
    with pytest.raises(InterruptedError):
        refresh.run_refresh(str(csv_dir), "csv", *zones, run_id="tuesday")


def test_incomplete_staging_blocks_curation_until_rerun(csv_dir, zones, monkeypatch):
    counts = refresh.run_refresh(str(csv_dir), "csv", *zones)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "stage_encounters", _simulate_interruption)
        refresh.run_refresh(str(csv_dir), "csv", *zones)
    with pytest.raises(RuntimeError, match="has not finished"):
        refresh.run_curated(zones[0].database, zones[1])

    assert refresh.run_refresh(str(csv_dir), "csv", *zones) == counts
    _assert_refreshed(*zones)


def test_bad_csv_input_fails_before_anything_is_written(csv_dir, zones, tmp_path):
    with pytest.raises(FileNotFoundError, match="missing CSV input"):
        refresh.run_refresh(str(tmp_path / "nowhere"), "csv", *zones)
    (csv_dir / "claims.csv").write_text("claim_id,amount\n1,2\n")
    with pytest.raises(ValueError, match="wrong header in .*claims.csv"):
        refresh.run_refresh(str(csv_dir), "csv", *zones)
    assert not (tmp_path / "staging").exists()


def test_cli_exposes_mart_options(spark, small_dir, tmp_path):
    def run_job(job, *options):
        cli.main(
            [
                "run",
                job,
                "--data-dir",
                small_dir,
                *options,
                "--save",
                f"{tmp_path}/{job}",
            ]
        )
        return spark.read.parquet(f"{tmp_path}/{job}")

    flagged_df = run_job("readmission_risk", "--days", "7", "--min-gap", "0").filter(
        "is_7_day_readmission"
    )
    assert {row.days_since_prev_discharge for row in flagged_df.collect()} == set(
        range(8)
    )
    claims_df = RawTables(spark, small_dir)["claims"]
    assert (
        run_job("claims_with_diagnosis", "--one-primary").count() == claims_df.count()
    )


def test_curation_reads_database_by_name_without_changing_location(
    spark, csv_dir, zones, tmp_path
):
    staging, curated = zones
    refresh.run_staging(refresh.read_raw(spark, str(csv_dir), "csv"), staging)
    original_files = staging.table("claims").inputFiles()
    command = [
        "curate",
        "--staging-database",
        staging.database,
        "--curated",
        curated.location,
    ]
    cli.main([*command, "--curated-database", curated.database])
    _assert_refreshed(*zones)

    with pytest.raises(ValueError, match="is registered, but not at"):
        cli.main([*command, "--staging", str(tmp_path / "elsewhere")])
    assert staging.table("claims").inputFiles() == original_files


def test_curation_builds_primary_codings_once(csv_dir, zones, monkeypatch):
    calls, original_cls = [], refresh.PrimaryCodings
    monkeypatch.setattr(
        refresh, "PrimaryCodings", lambda df: calls.append(1) or original_cls(df)
    )
    refresh.run_refresh(str(csv_dir), "csv", *zones)
    assert calls == [1]


def test_updates_propagate_from_staging_to_marts_after_interruption(
    spark, awkward_dir, tmp_path, monkeypatch
):
    staging, curated = get_zones(spark, str(tmp_path))
    jobs.raw_to_staging(spark, awkward_dir, str(tmp_path), "first_name")
    assert spark.table("first_name.encounters").count()
    command = ["update", "--raw", awkward_dir, "--staging", staging.location]
    command += ["--staging-database", staging.database]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        original_replace = Zone.replace
        patch.setattr(
            Zone,
            "replace",
            lambda zone, name, df: _simulate_interruption(
                original_replace(zone, name, df.limit(3))
            ),
        )
        cli.main(command)
    with pytest.raises(RuntimeError, match="has not finished"):
        refresh.run_curated("first_name", curated)

    cli.main(command)
    refresh.run_curated("first_name", curated)
    merge_sql = get_definition_sql("merge_encounter_updates")
    assert_matches_sql(spark.table("first_name.encounters"), awkward_dir, merge_sql)
    totals_df = updates.compute_control_totals(staging, curated)
    assert_matches_sql(
        totals_df, awkward_dir, get_definition_sql("refresh_with_updates")
    )
