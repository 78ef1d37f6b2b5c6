"""Streaming jobs that process all available files of a raw table, then stop.

When rerun with the same output directory, a job processes only files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from caremarts.raw import RawTables
from caremarts.sources.scratch import resolve_output_dir
from caremarts.streaming import claims, stays


def stream_stage_encounters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage encounters incrementally, dropping duplicates no matter how late they arrive."""
    table_dir = f"{resolve_output_dir(spark, output_dir)}/live_encounters"
    encounters = RawTables(spark, data_dir).stream("encounters")
    return stays.stage_encounter_stream(encounters, table_dir).catch_up()


def stream_readmission_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the readmission mart, recomputing flags when an earlier stay arrives late."""
    table_dir = f"{resolve_output_dir(spark, output_dir)}/live_readmissions"
    encounters = RawTables(spark, data_dir).stream("encounters")
    return stays.readmission_risk(encounters, table_dir).catch_up()


def stream_open_stays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the count of currently admitted patients per department."""
    raw = RawTables(spark, data_dir)
    table_dir = f"{resolve_output_dir(spark, output_dir)}/live_open_stays"
    updates = raw.stream("encounter_updates")
    return stays.open_stays(
        updates, raw["encounters"], raw["providers"], table_dir
    ).catch_up()


def stream_cost_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the cost mart as claims arrive."""
    raw = RawTables(spark, data_dir)
    table_dir = f"{resolve_output_dir(spark, output_dir)}/live_costs"
    return claims.maintain_cost_summary(
        raw.stream("claims"), raw["diagnoses"], table_dir
    ).catch_up()


def stream_claim_stay_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each claim to its stay, regardless of arrival order."""
    raw = RawTables(spark, data_dir)
    table_dir = f"{resolve_output_dir(spark, output_dir)}/live_matches"
    matches = claims.match_claims_to_stays(
        raw.stream("claims"), raw.stream("encounters"), table_dir
    )
    return matches.catch_up()


def stream_denial_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each payer's denial rate over sliding seven-day windows."""
    table_dir = f"{resolve_output_dir(spark, output_dir)}/live_denials"
    updates = RawTables(spark, data_dir).stream("claim_updates")
    return claims.aggregate_denial_windows(updates, table_dir).catch_up()


def stream_stalled_claims(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for pending claims that have not been updated for over 14 days."""
    table_dir = f"{resolve_output_dir(spark, output_dir)}/live_stalled_claims"
    updates = RawTables(spark, data_dir).stream("claim_updates")
    return claims.detect_stalled_claims(updates, table_dir).catch_up()
