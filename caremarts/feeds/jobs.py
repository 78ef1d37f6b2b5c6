"""Jobs that ingest batches and produce exports, extracts and samples."""

from pyspark.sql import DataFrame, SparkSession

from caremarts.feeds import csv_lines, deliveries, extracts, late_coding
from caremarts.functions import draws
from caremarts.operators import ordering, sampling
from caremarts.plans.updates import add_late_codings
from caremarts.raw import RawTables
from caremarts.schemas import ENCOUNTERS, STAGED_PATIENTS
from caremarts.sources.csv import scan_csv, write_csv
from caremarts.sources.parquet import write_and_reload
from caremarts.sources.scratch import resolve_output_dir
from caremarts.sources.zones import get_zones
from caremarts.staging.cleaning import deduplicate_encounters, stage_patients

DEFAULT_SEED = 42

# Share of patients per study cohort, and per equally weighted group (independent of cohort).
COHORT_WEIGHTS = {"outreach": 0.15, "control": 0.85}
GROUP_WEIGHTS = {1: 0.25, 2: 0.25, 3: 0.25, 4: 0.25}


def load_encounter_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid CSV lines as raw stays, quarantine the rest, and return each line's result."""
    base_dir = resolve_output_dir(spark, output_dir)
    parsed = csv_lines.parse_lines(RawTables(spark, data_dir)["encounter_lines"])
    valid = parsed.filter("is_valid").select("line_id", *ENCOUNTERS.names)
    invalid = parsed.filter("NOT is_valid").select("line_id", "file_name", "line_text")
    loaded = write_and_reload(valid, f"{base_dir}/loaded_encounters")
    quarantined = write_and_reload(invalid, f"{base_dir}/quarantined_lines")
    return loaded.selectExpr(
        "line_id", "true AS is_valid", *ENCOUNTERS.names
    ).unionByName(
        quarantined.selectExpr("line_id", "false AS is_valid"), allowMissingColumns=True
    )


def scan_csv_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the encounter IDs in each input CSV file, including duplicates."""
    return csv_lines.scan_csv_keys(RawTables(spark, data_dir)["encounter_lines"])


def export_patients_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the staged patients as CSV with a header, then read the export back."""
    path = f"{resolve_output_dir(spark, output_dir)}/patients_export"
    write_csv(stage_patients(RawTables(spark, data_dir)["patients"]), path)
    return scan_csv(spark, path, STAGED_PATIENTS)


def append_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append non-cancelled stay updates to the raw stay snapshot without deduplicating."""
    raw = RawTables(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/encounter_batches"
    updates = raw["encounter_updates"].filter("NOT is_cancelled")
    deliveries.write_batch(raw["encounters"], path, ENCOUNTERS, "snapshot")
    deliveries.write_batch(updates, path, ENCOUNTERS, "updates")
    return deliveries.read_batches(spark, path, ENCOUNTERS)


def explode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each coding sheet into one diagnosis row per entry."""
    return late_coding.explode_codes(RawTables(spark, data_dir)["coding_sheets"])


def backfill_late_coding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill diagnoses for uncoded stays from late coding sheets, and return the new rows."""
    staging, _ = get_zones(spark, resolve_output_dir(spark, output_dir))
    return add_late_codings(RawTables(spark, data_dir), staging)


def format_stay_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format stays with prefixed keys and dates in their source format."""
    return extracts.format_stay_extract(RawTables(spark, data_dir)["encounters"])


def assign_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to all stays in admission order, starting at 1."""
    return extracts.assign_surrogate_keys(RawTables(spark, data_dir).stays())


def first_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Preview the ``count`` lowest patient IDs in the raw data."""
    patient_ids = RawTables(spark, data_dir)["patients"].select("patient_id")
    return ordering.first_rows(patient_ids, ["patient_id"], count)


def shuffle_rows(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the raw stay rows in a reproducible random order."""
    return sampling.shuffle_rows(
        RawTables(spark, data_dir)["encounters"], "encounter_id", seed
    )


def sample_exact(
    spark: SparkSession, data_dir: str, fraction: float = 0.02, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample an exact fraction of stays for audit, deduplicating first to avoid sampling bias."""
    stays = deduplicate_encounters(RawTables(spark, data_dir)["encounters"])
    return sampling.sample_exact(stays, "encounter_id", fraction, seed)


def drop_fraction(
    spark: SparkSession, data_dir: str, rate: float = 0.05, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Drop a random fraction of claims to test a report's sensitivity to missing data."""
    return sampling.drop_fraction(
        RawTables(spark, data_dir)["claims"], "claim_id", rate, seed
    )


def assign_cohort(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each patient to outreach or control and, independently, to one of four groups."""
    return RawTables(spark, data_dir)["patients"].select(
        "patient_id",
        draws.assign_cohort("patient_id", COHORT_WEIGHTS, seed).alias("cohort"),
        draws.assign_cohort("patient_id", GROUP_WEIGHTS, seed, "group").alias(
            "group_no"
        ),
    )
