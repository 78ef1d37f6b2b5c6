"""Incremental jobs that apply the update feeds. Rerunning with the same output directory resumes."""

from pyspark.sql import DataFrame, SparkSession

from caremarts.incremental import history
from caremarts.incremental.costs import CostMart
from caremarts.incremental.merges import split_deliveries
from caremarts.incremental.readmissions import ReadmissionMart
from caremarts.plans.updates import update_claims, update_stays
from caremarts.raw import RawTables
from caremarts.sources.parquet import write_and_reload
from caremarts.sources.scratch import resolve_output_dir
from caremarts.sources.zones import get_zones


def merge_encounter_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Merge late-arriving, corrected and cancelled stays into staging, one delivery at a time."""
    staging, _ = get_zones(spark, resolve_output_dir(spark, output_dir))
    return update_stays(RawTables(spark, data_dir), staging, deliveries)


def merge_claim_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 1,
) -> DataFrame:
    """Merge new claims and payer decisions into the staged claims."""
    staging, _ = get_zones(spark, resolve_output_dir(spark, output_dir))
    return update_claims(RawTables(spark, data_dir), staging, deliveries)


def refresh_readmissions_incrementally(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the stay updates to the stored readmission mart and return the changed rows."""
    raw = RawTables(spark, data_dir)
    mart = ReadmissionMart(
        spark, f"{resolve_output_dir(spark, output_dir)}/current_readmissions"
    )
    mart.start_from(raw.stays())
    return mart.merge_feed(raw["encounter_updates"])


def refresh_costs_incrementally(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Apply the claim updates to the stored cost mart without re-aggregating all claims."""
    raw = RawTables(spark, data_dir)
    mart = CostMart(spark, f"{resolve_output_dir(spark, output_dir)}/current_costs")
    mart.start_from(raw["claims"], raw["diagnoses"])
    for label, updates in split_deliveries(
        raw["claim_updates"], deliveries, mart.labels()
    ).items():
        mart.merge(label, updates)
    return mart.read()


def claim_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each claim's status history as validity periods for point-in-time queries."""
    raw = RawTables(spark, data_dir)
    periods = history.claim_status_history(raw["claims"], raw["claim_updates"])
    return write_and_reload(
        periods, f"{resolve_output_dir(spark, output_dir)}/claim_status_history"
    )
