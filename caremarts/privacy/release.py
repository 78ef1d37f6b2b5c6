"""Pseudonymized stays for research, without names, exact dates or source ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, pmod, sha2, year

from caremarts.functions.dates import length_of_stay
from caremarts.marts.coding import stays_with_main_code
from caremarts.operators.joins import lookup
from caremarts.operators.rows import union_batches, mask_when

# Quasi-identifiers: in combination, these could re-identify a patient.
DEMOGRAPHIC_COLUMNS = ["birth_decade", "gender", "state"]
_ID_COLUMNS = {"stay": "encounter_id", "patient": "patient_id"}


def _token(kind: str, secret: str) -> Column:
    return sha2(concat_ws(":", lit(secret), lit(kind), _ID_COLUMNS[kind]), 256)


def research_release(
    stays: DataFrame,
    patients: DataFrame,
    diagnoses: DataFrame,
    secret: str,
    min_patients: int = 5,
) -> DataFrame:
    """Pseudonymize each stay using tokens keyed with ``secret``.

    Demographics are suppressed if fewer than ``min_patients`` patients with stays share them.
    """
    birth_year = year("date_of_birth")
    cohort = stays.select("patient_id").distinct().join(patients, "patient_id", "left")
    generalized = cohort.withColumn("birth_decade", birth_year - pmod(birth_year, 10))
    demographics = generalized.select("patient_id", *DEMOGRAPHIC_COLUMNS)
    with_counts = lookup(
        demographics,
        demographics.groupBy(*DEMOGRAPHIC_COLUMNS).count(),
        DEMOGRAPHIC_COLUMNS,
    )
    flagged = with_counts.withColumn("is_suppressed", col("count") < min_patients)
    masked = mask_when(flagged, col("is_suppressed"), DEMOGRAPHIC_COLUMNS)
    return lookup(
        stays_with_main_code(stays, diagnoses), masked, ["patient_id"]
    ).select(
        *(_token(kind, secret).alias(f"{kind}_token") for kind in _ID_COLUMNS),
        *DEMOGRAPHIC_COLUMNS,
        "is_suppressed",
        year("admission_date").alias("admission_year"),
        length_of_stay().alias("length_of_stay_days"),
        "main_code",
    )


def build_token_map(encounters: DataFrame, secret: str) -> DataFrame:
    """Map each ``token`` to its ``kind`` and ``id``.

    The map allows re-identification, so it must be stored separately from the release.
    """
    token_maps = (
        encounters.select(column)
        .distinct()
        .select(_token(kind, secret).alias("token"), lit(kind).alias("kind"), column)
        .withColumnRenamed(column, "id")
        for kind, column in _ID_COLUMNS.items()
    )
    return union_batches(*token_maps)
