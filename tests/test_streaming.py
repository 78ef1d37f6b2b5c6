"""Tests for streaming jobs across multiple micro-batches, interruptions and restarts."""

import os

import pytest
from caremarts.raw import RawTables
from caremarts.streaming import claims, jobs
from tests.comparison import assert_rows
from tests.tables import claim, make_claim_update, stay, write_tables


@pytest.mark.parametrize(
    "job", [jobs.stream_stage_encounters, jobs.stream_readmission_risk]
)
def test_supports_relative_paths_with_spaces(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path / "ward a", encounters=[stay(1, 1, "2024-01-01", None)]
    )
    relative_dir = os.path.relpath(data_dir)
    assert_rows(
        job(spark, f"{relative_dir}/", relative_dir).select("encounter_id"), [(1,)]
    )


def test_ingests_late_arriving_file_with_old_modification_time(spark, tmp_path):
    data_dir = write_tables(tmp_path, encounters=[stay(1, 1, "2024-01-01", None)])
    jobs.stream_stage_encounters(spark, data_dir, data_dir)
    write_tables(data_dir, encounters=[stay(2, 1, "2001-01-01", None)])
    for file in (tmp_path / "encounters.parquet").iterdir():
        os.utime(file, (1, 1))
    staged_df = jobs.stream_stage_encounters(spark, data_dir, data_dir)
    assert_rows(staged_df.select("encounter_id"), [(1,), (2,)])


def test_running_stream_raises_alerts_on_timeout_and_clears_them_on_update(
    spark, tmp_path, settings
):
    settings({"spark.sql.shuffle.partitions": "2"})
    data_dir = write_tables(
        tmp_path, claim_updates=[make_claim_update(1, 0, claim(1, 1, 10))]
    )
    alerts_table = claims.detect_stalled_claims(
        RawTables(spark, data_dir).stream("claim_updates"), f"{data_dir}/live"
    )
    query = alerts_table.start(processingTime="0 seconds")
    try:
        for update, expected_alerts in [
            (make_claim_update(2, 14, claim(2, 1, 10, status="Paid")), []),
            (make_claim_update(3, 14.001, claim(3, 1, 10, status="Paid")), [(1,)]),
            (make_claim_update(4, 1, claim(1, 1, 10, status="Denied")), []),
        ]:
            write_tables(data_dir, claim_updates=[update])
            query.processAllAvailable()
            assert_rows(alerts_table.read().select("claim_id"), expected_alerts)
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
