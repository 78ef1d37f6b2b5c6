"""Job entry points for reports on stays, patients and conditions."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from caremarts.clinical import cohorts, conditions, norms, occupancy, returns, timelines
from caremarts.raw import RawTables
from caremarts.sources.parquet import write_and_reload
from caremarts.sources.scratch import resolve_output_dir

_DATE_COLUMNS = ("admission_date", "discharge_date")


def stays_as_of(
    spark: SparkSession, data_dir: str, day: datetime.date = datetime.date(2025, 6, 30)
) -> DataFrame:
    """Return a point-in-time snapshot of stays as of a given date."""
    stays = RawTables(spark, data_dir).stay_columns(
        "patient_id", *_DATE_COLUMNS, "discharge_disposition"
    )
    return occupancy.get_stays_as_of(stays, day)


def bed_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each completed stay into one row per night in hospital."""
    return occupancy.explode_bed_nights(
        RawTables(spark, data_dir).stay_columns("patient_id", *_DATE_COLUMNS)
    )


def daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions, discharges and occupied beds for every department and day."""
    raw = RawTables(spark, data_dir)
    stays = raw.stay_columns(*_DATE_COLUMNS, "attending_provider_id")
    return occupancy.compute_daily_census(stays, raw["providers"])


def monthly_admission_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly admissions by type, with a smoothed trend and year-over-year comparison."""
    stays = RawTables(spark, data_dir).stay_columns("admission_date", "admission_type")
    return occupancy.compute_monthly_admission_trend(stays)


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping and adjacent stays so that transfers are not counted as readmissions."""
    return timelines.build_care_episodes(
        RawTables(spark, data_dir).stay_columns("patient_id", *_DATE_COLUMNS)
    )


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with overlapping stays, a sign of duplicate entries or shared records."""
    stays = RawTables(spark, data_dir).stay_columns("patient_id", *_DATE_COLUMNS)
    return timelines.find_overlapping_stays(stays)


def frequent_patients(
    spark: SparkSession, data_dir: str, min_stays: int = 4, days: int = 365
) -> DataFrame:
    """Find patients with frequent admissions within a time window (one year by default)."""
    stays = RawTables(spark, data_dir).stay_columns("patient_id", "admission_date")
    return timelines.find_frequent_patients(stays, min_stays, days)


def readmission_rates_by_diagnosis(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Compute the readmission rate for each diagnosis."""
    raw = RawTables(spark, data_dir)
    return returns.compute_readmission_rates_by_diagnosis(
        raw.stays(), raw["diagnoses"], raw.horizon(), days
    )


def time_to_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to readmission, accounting for right-censored follow-up."""
    raw = RawTables(spark, data_dir)
    stays = raw.stay_columns("patient_id", *_DATE_COLUMNS, "discharge_disposition")
    return returns.estimate_time_to_readmission(stays, raw.horizon())


def expected_discharge_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each open stay's discharge date from its diagnosis and admission type."""
    raw = RawTables(spark, data_dir)
    return norms.expected_discharge_dates(raw.stays(), raw["diagnoses"])


def los_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize length of stay by diagnosis and admission type, counting each stay once."""
    raw = RawTables(spark, data_dir)
    return norms.compute_los_distribution(raw.stays(), raw["diagnoses"])


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's observed and expected length of stay, adjusted for case mix."""
    raw = RawTables(spark, data_dir)
    return norms.provider_scorecard(raw["providers"], raw.stays(), raw["diagnoses"])


def standardized_admission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age- and gender-standardized admission rates by state."""
    raw = RawTables(spark, data_dir)
    return norms.compute_standardized_admission_rates(raw["patients"], raw.stays())


def comorbidity_pairs(
    spark: SparkSession, data_dir: str, min_stays: int = 3
) -> DataFrame:
    """Find diagnosis pairs that frequently co-occur in a stay and compute their lift."""
    return conditions.comorbidity_pairs(
        RawTables(spark, data_dir)["diagnoses"], min_stays
    )


def frequent_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four diagnosis codes across patient histories."""
    raw = RawTables(spark, data_dir)
    return conditions.frequent_code_sets(raw.stays(), raw["diagnoses"])


def diagnosis_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count diagnosis transitions between each patient's consecutive stays."""
    raw = RawTables(spark, data_dir)
    return conditions.count_diagnosis_transitions(raw.stays(), raw["diagnoses"])


def approx_distinct_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write mergeable HyperLogLog sketches and estimate distinct patients per code and year."""
    raw = RawTables(spark, data_dir)
    sketches = conditions.patient_sketches(raw.stays(), raw["diagnoses"])
    stored_sketches = write_and_reload(
        sketches, f"{resolve_output_dir(spark, output_dir)}/patient_sketches"
    )
    return conditions.estimate_distinct_patients(stored_sketches)


def similar_patients(spark: SparkSession, data_dir: str, peers: int = 3) -> DataFrame:
    """Find patients with a similar set of conditions, for case comparison."""
    raw = RawTables(spark, data_dir)
    return conditions.similar_patients(raw.stays(), raw["diagnoses"], peers=peers)


def aftercare_matched_cohort(
    spark: SparkSession, data_dir: str, max_age_gap_days: int = 1826
) -> DataFrame:
    """Match aftercare patients with controls discharged home to compare readmission rates."""
    raw = RawTables(spark, data_dir)
    return cohorts.aftercare_matched_cohort(
        raw.stays(), raw["patients"], raw["diagnoses"], raw.horizon(), max_age_gap_days
    )
