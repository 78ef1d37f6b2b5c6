"""Tests for the tables written by the feed and data quality jobs."""

import pytest
from pyspark.sql import DataFrameWriter

from caremarts.feeds import jobs as feeds
from caremarts.quality import jobs as quality
from tests.comparison import assert_rows
from tests.tables import claim, make_diagnosis, stay, write_tables


def test_malformed_lines_are_quarantined_with_source_file(spark, tmp_path):
    lines = [(1, "a.csv", '7,8,2024-01-01,,Urgent,"Home, alone",'), (2, "b.csv", "7;8")]
    feeds.load_encounter_csv(
        spark, write_tables(tmp_path, encounter_lines=lines), str(tmp_path)
    )
    expected = [(1, 7, 8, "2024-01-01", None, "Urgent", "Home, alone", None)]
    assert_rows(spark.read.parquet(f"{tmp_path}/loaded_encounters"), expected)
    assert_rows(spark.read.parquet(f"{tmp_path}/quarantined_lines"), lines[1:])


def test_backfill_is_idempotent(spark, tmp_path):
    codes = [{"icd10_code": code, "description": None} for code in ("B1", "B2")]
    sheets = [(1, 1, codes), (2, 2, codes[1:]), (3, 2, codes), (4, 2, [])]
    data_dir = write_tables(
        tmp_path, diagnoses=[make_diagnosis(40, 1, "A1")], coding_sheets=sheets
    )

    new_rows = [(41, 2, "B1", None, "true"), (42, 2, "B2", None, "false")]
    assert_rows(feeds.backfill_late_coding(spark, data_dir, data_dir), new_rows)
    assert_rows(feeds.backfill_late_coding(spark, data_dir, data_dir), [])
    staged_df = spark.read.parquet(f"{data_dir}/staging/diagnoses")
    assert_rows(staged_df, [make_diagnosis(40, 1, "A1"), *new_rows])


def test_backfill_resumes_after_partially_written_stay(spark, tmp_path, monkeypatch):
    codes = [{"icd10_code": code, "description": None} for code in ("B1", "B2")]
    data_dir = write_tables(tmp_path, coding_sheets=[(1, 7, codes)])
    original_parquet = DataFrameWriter.parquet

    def fail_after_partial_append(writer, path, mode=None):
        if mode != "append":
            return original_parquet(writer, path, mode)
        original_parquet(writer._df.filter("diagnosis_id = 2").write, path, mode)
        raise InterruptedError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "parquet", fail_after_partial_append)
        feeds.backfill_late_coding(spark, data_dir, data_dir)
    expected = [(1, 7, "B1", None, "true"), (2, 7, "B2", None, "false")]
    assert_rows(feeds.backfill_late_coding(spark, data_dir, data_dir), expected[:1])
    assert_rows(spark.read.parquet(f"{data_dir}/staging/diagnoses"), expected)


def test_append_batches_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = feeds.append_batches(spark, awkward_dir, str(tmp_path)).collect()
    assert_rows(feeds.append_batches(spark, awkward_dir, str(tmp_path)), first_run_rows)


def test_each_stay_is_written_once_as_accepted_or_quarantined(spark, tmp_path):
    valid_row = stay(1, 1, "2024-01-01", None)
    invalid_row = stay(2, 1, "soon", "later")
    data_dir = write_tables(tmp_path, encounters=[valid_row, invalid_row] * 2)
    quality.validate_encounters(spark, data_dir, data_dir)

    partition_prefix = f"{data_dir}/checked_encounters/outcome="
    assert_rows(spark.read.parquet(f"{partition_prefix}accepted"), [(*valid_row, [])])
    failed_rules = ["bad_admission", "bad_discharge"]
    assert_rows(
        spark.read.parquet(f"{partition_prefix}quarantined"),
        [(*invalid_row, failed_rules)],
    )


def test_each_claim_is_written_once_as_accepted_or_quarantined(spark, tmp_path):
    valid_row = claim(1, 1, 10)
    invalid_row = claim(2, 1, 10, 11, None, "Denied")
    data_dir = write_tables(tmp_path, claims=[valid_row, invalid_row])
    quality.validate_claims(spark, data_dir, data_dir)

    partition_prefix = f"{data_dir}/checked_claims/outcome="
    assert_rows(spark.read.parquet(f"{partition_prefix}accepted"), [(*valid_row, [])])
    failed_rules = ["allowed_over_billed", "denied_not_zero"]
    assert_rows(
        spark.read.parquet(f"{partition_prefix}quarantined"),
        [(*invalid_row, failed_rules)],
    )
