"""Cross-table checks: referential integrity and reconciliation of totals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from caremarts.functions.money import sum_or_zero
from caremarts.marts.coding import filter_primary_diagnoses
from caremarts.operators.joins import lookup
from caremarts.operators.rows import union_batches


def _find_violations(df: DataFrame, id_column: str, **conditions: str) -> DataFrame:
    """Return one row for each record and named SQL condition that it matches."""
    names = array(
        *(when(expr(condition), name) for name, condition in conditions.items())
    )
    findings = df.select(
        explode(names).alias("finding"), col(id_column).alias("row_id")
    )
    return findings.filter("finding IS NOT NULL")


def check_referential_integrity(
    patients: DataFrame,
    providers: DataFrame,
    stays: DataFrame,
    diagnoses: DataFrame,
    claims: DataFrame,
) -> DataFrame:
    """Return each ``finding`` with the ``row_id`` of the affected stay, diagnosis or claim."""
    known_patients = patients.selectExpr("patient_id", "true AS has_patient")
    known_providers = providers.selectExpr(
        "provider_id AS attending_provider_id", "true AS has_provider"
    )
    stay_patients = stays.selectExpr("encounter_id", "patient_id AS stay_patient_id")

    joined_stays = lookup(stays, known_patients, ["patient_id"])
    joined_stays = lookup(joined_stays, known_providers, ["attending_provider_id"])
    joined_claims = lookup(
        lookup(claims, stay_patients, ["encounter_id"]), known_patients, ["patient_id"]
    )
    return union_batches(
        _find_violations(
            joined_stays,
            "encounter_id",
            stay_without_patient="has_patient IS NULL",
            stay_without_provider="has_provider IS NULL AND attending_provider_id IS NOT NULL",
        ),
        _find_violations(
            lookup(diagnoses, stay_patients, ["encounter_id"]),
            "diagnosis_id",
            diagnosis_without_stay="stay_patient_id IS NULL",
        ),
        _find_violations(
            joined_claims,
            "claim_id",
            claim_without_stay="stay_patient_id IS NULL",
            claim_without_patient="has_patient IS NULL",
            claim_patient_differs="stay_patient_id != patient_id",
        ),
    )


def reconcile_cost_mart(claims: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Reconcile the billed total per payer between the source claims and the cost mart.

    The two differ because the mart counts a claim once for every primary diagnosis of its stay.
    """
    primary_counts = filter_primary_diagnoses(diagnoses).groupBy("encounter_id").count()
    fanout = coalesce("count", lit(1))
    billed = col("billed_amount")
    return (
        lookup(claims, primary_counts, ["encounter_id"])
        .groupBy("insurance_provider")
        .agg(
            count("*").alias("claim_count"),
            count_if(col("count").isNull()).alias("uncoded_claims"),
            count_if(fanout > 1).alias("repeated_claims"),
            sum_or_zero(billed).alias("source_billed"),
            sum_or_zero(billed * fanout).alias("mart_billed"),
            sum_or_zero(billed * (fanout - 1)).alias("overcount"),
        )
    )
