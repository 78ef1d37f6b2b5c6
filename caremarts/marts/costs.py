"""Claim totals by primary diagnosis and payer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from caremarts.functions.money import CLAIM_TOTALS
from caremarts.marts.coding import DIAGNOSIS_COLUMNS, PrimaryCodings

COST_KEYS = [*DIAGNOSIS_COLUMNS, "insurance_provider"]


def _totals() -> list[Column]:
    return [
        col(amount).cast("double").alias(name) for amount, name in CLAIM_TOTALS.items()
    ]


def claims_cost_summary(
    claims: DataFrame, diagnoses: DataFrame, one_primary: bool = False
) -> DataFrame:
    """Sum billed, allowed and paid amounts by diagnosis and payer, regardless of claim status.

    A claim counts under every primary diagnosis of its stay, so re-coded stays inflate the totals
    unless ``one_primary`` is set. Uncoded claims are grouped under a null diagnosis. A total is
    null if all of its amounts are null, such as when every claim is pending.
    """
    return compute_cost_totals(claims, PrimaryCodings(diagnoses, one_primary))


def compute_cost_totals(claims: DataFrame, codings: PrimaryCodings) -> DataFrame:
    """Compute :func:`claims_cost_summary` from ``codings`` shared with other marts."""
    sums = codings.sum_by(claims, "insurance_provider", list(CLAIM_TOTALS))
    return sums.select(*COST_KEYS, *_totals())


def summarize_costs_by_main_diagnosis(
    claims: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Return claim counts and totals by main diagnosis and payer that reconcile with ``claims``."""
    with_count = claims.withColumn("claim_count", lit(1))
    codings = PrimaryCodings(diagnoses, one_primary=True)
    sums = codings.sum_by(
        with_count, "insurance_provider", ["claim_count", *CLAIM_TOTALS]
    )
    return sums.select(*COST_KEYS, "claim_count", *_totals())
