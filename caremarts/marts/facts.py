"""Wide fact tables with one row per stay or per patient.

Diagnoses and claims are each aggregated to the table's grain before they are joined, to avoid
join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, min_by, when

from caremarts.functions.dates import length_of_stay
from caremarts.functions.money import coalesce_zero, total
from caremarts.marts.coding import patient_codes
from caremarts.operators.joins import lookup

_PATIENT_COLUMNS = ["date_of_birth", "gender", "state"]
_PROVIDER_COLUMNS = ["specialty", "department"]


def with_patient(df: DataFrame, patients: DataFrame, *columns: str) -> DataFrame:
    """Add the given patient columns, null if the patient is unknown."""
    return lookup(df, patients.select("patient_id", *columns), ["patient_id"])


def with_provider(stays: DataFrame, providers: DataFrame, *columns: str) -> DataFrame:
    """Add the given attending provider columns, null if the provider is unknown."""
    attending = providers.select(
        col("provider_id").alias("attending_provider_id"), *columns
    )
    return lookup(stays, attending, ["attending_provider_id"])


def with_coding(stays: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Add each stay's ``main_code`` and ``diagnosis_count``, in one pass over the diagnoses."""
    primary_id = when(col("is_primary") == "true", col("diagnosis_id"))
    diagnosis_summary = diagnoses.groupBy("encounter_id").agg(
        min_by("icd10_code", primary_id).alias("main_code"),
        count("*").alias("diagnosis_count"),
    )
    return stays.join(diagnosis_summary, "encounter_id", "left").fillna(
        0, ["diagnosis_count"]
    )


def stay_facts(
    stays: DataFrame,
    patients: DataFrame,
    providers: DataFrame,
    diagnoses: DataFrame,
    claims: DataFrame,
) -> DataFrame:
    """Return one row per stay with length of stay, diagnosis, patient, provider and billing data."""
    billing = claims.groupBy("encounter_id").agg(
        count("*").alias("claim_count"),
        total("billed_amount").alias("total_billed"),
        total("paid_amount").alias("total_paid"),
    )
    facts = with_coding(stays, diagnoses).join(billing, "encounter_id", "left")
    facts = with_patient(facts, patients, *_PATIENT_COLUMNS)
    facts = with_provider(facts, providers, *_PROVIDER_COLUMNS)
    return facts.fillna(0, ["claim_count"]).select(
        "encounter_id",
        "patient_id",
        "admission_date",
        length_of_stay().alias("length_of_stay_days"),
        "main_code",
        *_PATIENT_COLUMNS,
        *_PROVIDER_COLUMNS,
        "diagnosis_count",
        "claim_count",
        "total_billed",
        "total_paid",
    )


def _aggregate_patient_utilization(stays: DataFrame) -> DataFrame:
    return stays.groupBy("patient_id").agg(
        count("*").alias("stay_count"),
        F.min("admission_date").alias("first_admission"),
        F.max("admission_date").alias("last_admission"),
        F.sum(greatest(length_of_stay(), lit(0))).alias("bed_days"),
    )


def _add_diagnosis_and_cost_metrics(
    utilization: DataFrame, stays: DataFrame, diagnoses: DataFrame, claims: DataFrame
) -> DataFrame:
    codes = patient_codes(stays, diagnoses)
    code_counts = codes.groupBy("patient_id").agg(count("*").alias("distinct_codes"))
    costs = claims.groupBy("patient_id").agg(
        F.sum("billed_amount").alias("total_billed"),
        F.sum("paid_amount").alias("total_paid"),
    )
    return (
        utilization.join(code_counts, "patient_id", "left")
        .join(costs, "patient_id", "left")
        .fillna(0, ["stay_count", "bed_days", "distinct_codes"])
        .withColumns(
            {name: coalesce_zero(name) for name in ("total_billed", "total_paid")}
        )
    )


def patient_summary(
    patients: DataFrame, stays: DataFrame, diagnoses: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return each patient's stay count, bed days, distinct code count and costs, defaulting to 0.

    Costs are attributed to the claim's ``patient_id``, which may differ from that of its stay.
    """
    utilization = patients.select("patient_id").join(
        _aggregate_patient_utilization(stays), "patient_id", "left"
    )
    return _add_diagnosis_and_cost_metrics(utilization, stays, diagnoses, claims)


def patient_utilization(
    stays: DataFrame, diagnoses: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return the :func:`patient_summary` columns for all patients with a stay, registered or not."""
    return _add_diagnosis_and_cost_metrics(
        _aggregate_patient_utilization(stays), stays, diagnoses, claims
    )
