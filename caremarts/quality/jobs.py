"""Data quality jobs for the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from caremarts.quality import integrity, plausibility, profiles, rules
from caremarts.raw import RawTables
from caremarts.sources.scratch import resolve_output_dir


def validate_encounters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write encounters as accepted or quarantined and return one row per rule violation."""
    raw = RawTables(spark, data_dir)
    validated = rules.validate_encounter_rules(raw["encounters"], raw["patients"])
    path = f"{resolve_output_dir(spark, output_dir)}/checked_encounters"
    return rules.write_with_quarantine(validated, "encounter_id", path)


def validate_claims(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write claims as accepted or quarantined and return one row per rule violation."""
    validated = rules.validate_claim_rules(RawTables(spark, data_dir)["claims"])
    path = f"{resolve_output_dir(spark, output_dir)}/checked_claims"
    return rules.write_with_quarantine(validated, "claim_id", path)


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays, diagnoses and claims that reference a missing or inconsistent record."""
    raw = RawTables(spark, data_dir)
    return integrity.check_referential_integrity(
        raw["patients"], raw["providers"], raw.stays(), raw["diagnoses"], raw["claims"]
    )


def reconcile_cost_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per payer how much re-coded stays inflate the cost mart relative to the claims."""
    raw = RawTables(spark, data_dir)
    return integrity.reconcile_cost_mart(raw["claims"], raw["diagnoses"])


def stays_after_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays of patients who were previously discharged as expired."""
    return plausibility.find_stays_after_death(RawTables(spark, data_dir).stays())


def code_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map diagnosis code variants, which split groups in the marts, to their canonical form."""
    return plausibility.map_code_variants(RawTables(spark, data_dir)["diagnoses"])


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the five raw tables."""
    return profiles.count_table_rows(RawTables(spark, data_dir).snapshot())


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, distinct and most frequent values in every column of the five raw tables."""
    return profiles.profile_tables(RawTables(spark, data_dir).snapshot())


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Detect hot keys: shared patient records, catch-all provider accounts and default codes."""
    raw = RawTables(spark, data_dir)
    stay_keys = ["patient_id", "attending_provider_id"]
    stay_hot_keys = profiles.approx_heavy_hitters(raw["encounters"], stay_keys, share)
    diagnosis_hot_keys = profiles.approx_heavy_hitters(
        raw["diagnoses"], ["icd10_code"], share
    )
    return stay_hot_keys.unionByName(diagnosis_hot_keys)
