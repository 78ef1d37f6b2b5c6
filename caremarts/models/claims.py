"""Claim-level models for denial probability and expected payment."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from caremarts.billing.payers import with_other_payer_flag
from caremarts.functions.money import safe_divide
from caremarts.functions.text import comparable
from caremarts.incremental.merges import VERSION_COLUMNS
from caremarts.marts.facts import with_coding
from caremarts.models.learning import (
    MAX_ITERATIONS,
    coding_features,
    fit_and_predict,
    log_band,
)
from caremarts.operators.joins import lookup
from caremarts.schemas import DECIDED_STATUSES


def _billing_features() -> dict[str, Column]:
    return {
        "payer": comparable("insurance_provider"),
        "other_payer": col("is_other_payer"),
        "bill": log_band("billed_amount"),
    }


def predict_claim_denial(
    claims: DataFrame,
    stays: DataFrame,
    patients: DataFrame,
    diagnoses: DataFrame,
    cutoff: datetime.date,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict the denial ``probability`` of every claim outside the training set.

    The model is trained on decided claims for stays admitted before ``cutoff``. ``denied`` holds
    the actual outcome and is null for undecided claims.
    """
    status = col("claim_status")
    denied = when(status.isin(DECIDED_STATUSES), status == "Denied")
    is_training = coalesce(
        denied.isNotNull() & (col("admission_date") < cutoff), lit(False)
    )
    dataset = lookup(
        claims, with_coding(stays, diagnoses).drop("patient_id"), ["encounter_id"]
    )
    dataset = with_other_payer_flag(dataset, patients).withColumns(
        {"denied": denied, "is_training": is_training}
    )
    features = {
        **_billing_features(),
        **coding_features(),
        "type": comparable("admission_type"),
    }
    label = when(col("is_training"), col("denied"))
    passthrough_columns = ["claim_id", "denied", "is_training"]
    scored = fit_and_predict(
        dataset, features, label, passthrough_columns, max_iterations
    )
    return scored.filter("NOT is_training").selectExpr(
        "claim_id", "denied", "prediction AS probability"
    )


def estimate_pending_payments(
    claims: DataFrame,
    patients: DataFrame,
    updates: DataFrame,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict ``estimated_paid`` for pending claims from decided claims' paid-to-billed ratios.

    ``later_paid`` is the paid amount on the claim's latest update, included for comparison only.
    """
    status = col("claim_status")
    billed = col("billed_amount")

    def clamp_ratio(ratio: Column) -> Column:
        return when(ratio < 0, 0.0).when(ratio > 1, 1.0).otherwise(ratio)

    label = when(
        status.isin(DECIDED_STATUSES),
        clamp_ratio(safe_divide(col("paid_amount"), billed)),
    )
    dataset = with_other_payer_flag(claims.filter(billed > 0), patients)
    passthrough_columns = ["claim_id", "claim_status", "billed_amount"]
    scored = fit_and_predict(
        dataset, _billing_features(), label, passthrough_columns, max_iterations
    )
    pending = scored.filter(status == "Pending")

    later_paid = max_by("paid_amount", struct(*VERSION_COLUMNS)).alias("later_paid")
    estimate = billed.cast("double") * clamp_ratio(col("prediction"))
    return pending.join(
        updates.groupBy("claim_id").agg(later_paid), "claim_id", "left"
    ).select(
        "claim_id", "billed_amount", "later_paid", estimate.alias("estimated_paid")
    )
