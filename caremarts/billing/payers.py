"""Payer reports covering expected reimbursement, payments and denials."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    max_by,
    percentile_approx,
    struct,
    when,
)

from caremarts.functions.money import apply_rate, safe_divide, total, sum_or_zero
from caremarts.incremental.merges import VERSION_COLUMNS, with_initial_version
from caremarts.marts.coding import claims_with_main_code
from caremarts.marts.readmissions import filter_readmitted_stays
from caremarts.operators.joins import lookup
from caremarts.operators.ordering import top_n_per_group
from caremarts.schemas import DECIDED_STATUSES, DERIVED_AMOUNT, PAID_STATUSES


def settle_claims(claims: DataFrame, payer_rates: DataFrame) -> DataFrame:
    """Compute each claim's expected allowed amount, payment and shortfall at contracted rates.

    Expected amounts are zero for denied claims and null for pending claims. The allowed amount is
    rounded to the cent before the payment rate is applied.
    """
    status = col("claim_status")
    allowed_amount = apply_rate(col("billed_amount"), col("allowed_rate"))
    payment_rate = when(status == "Paid", col("paid_rate")).otherwise(
        col("partial_rate")
    )
    status_override = when(status == "Denied", 0).when(status == "Pending", None)
    expected_paid = status_override.otherwise(apply_rate(allowed_amount, payment_rate))
    return lookup(claims, payer_rates, ["insurance_provider"]).select(
        "claim_id",
        status_override.otherwise(allowed_amount).alias("expected_allowed"),
        expected_paid.alias("expected_paid"),
        (expected_paid - col("paid_amount")).cast(DERIVED_AMOUNT).alias("shortfall"),
    )


def with_other_payer_flag(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Add ``is_other_payer``: whether the patient's registered payer differs (null if unknown)."""
    registered_payers = patients.selectExpr(
        "patient_id", "insurance_provider AS usual_payer"
    )
    is_other_payer = col("usual_payer") != col("insurance_provider")
    joined = lookup(claims, registered_payers, ["patient_id"])
    return joined.withColumn("is_other_payer", is_other_payer).drop("usual_payer")


def compute_payer_performance(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Compute each payer's denial and collection rates over adjudicated claims.

    Also counts claims for patients registered with a different payer.
    """
    billed = col("billed_amount")
    paid = col("paid_amount")
    is_decided = col("claim_status").isin(DECIDED_STATUSES)
    is_decided_with_amounts = is_decided & billed.isNotNull() & paid.isNotNull()
    # Pre-aggregate to limit join skew: a shared patient record is reduced to one row per payer.
    patient_totals = claims.groupBy("patient_id", "insurance_provider").agg(
        count("*").alias("claims"),
        count_if(is_decided).alias("decided"),
        count_if(col("claim_status") == "Denied").alias("denied"),
        F.sum(when(is_decided_with_amounts, paid)).alias("paid"),
        F.sum(when(is_decided_with_amounts, billed)).alias("billed"),
    )
    return (
        with_other_payer_flag(patient_totals, patients)
        .groupBy("insurance_provider")
        .agg(
            F.sum("claims").alias("claim_count"),
            F.sum("decided").alias("decided_count"),
            safe_divide(F.sum("denied"), F.sum("decided")).alias("denial_rate"),
            safe_divide(F.sum("paid"), F.sum("billed")).alias("collection_rate"),
            expr("sum(if(is_other_payer, claims, 0)) AS other_payer_claims"),
        )
    )


def summarize_denial_overturns(claims: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarize the latest outcome of claims that were ever denied, by current payer.

    A denial is overturned if the claim's latest version is fully or partially paid. ``recovered``
    is the total paid on those claims; ``still_denied`` is the total billed on claims still denied.
    """
    is_denied = col("claim_status") == "Denied"
    is_paid = col("claim_status").isin(PAID_STATUSES)
    outcome = struct(
        "insurance_provider", "claim_status", "billed_amount", "paid_amount"
    )
    # Snapshot rows predate all updates, so only denied snapshot rows can affect the result.
    versions = with_initial_version(claims.filter(is_denied)).unionByName(updates)
    return (
        versions.groupBy("claim_id")
        .agg(
            max_by(outcome, struct(*VERSION_COLUMNS)).alias("latest"),
            bool_or(is_denied).alias("was_denied"),
        )
        .filter("was_denied")
        .select("latest.*")
        .groupBy("insurance_provider")
        .agg(
            count("*").alias("denied_claims"),
            count_if(is_paid).alias("overturned_claims"),
            (count_if(is_paid) / count("*")).alias("overturn_rate"),
            sum_or_zero(when(is_paid, col("paid_amount"))).alias("recovered"),
            sum_or_zero(when(is_denied, col("billed_amount"))).alias("still_denied"),
        )
    )


def compute_readmission_costs(
    claims: DataFrame, readmission_risk: DataFrame
) -> DataFrame:
    """Compute each payer's total payments and billed and paid amounts for 30-day readmissions."""
    readmission_flags = filter_readmitted_stays(readmission_risk).select(
        "encounter_id", "is_30_day_readmission"
    )
    is_readmission = col("is_30_day_readmission")
    return (
        lookup(claims, readmission_flags, ["encounter_id"])
        .groupBy("insurance_provider")
        .agg(
            count("*").alias("claim_count"),
            sum_or_zero("paid_amount").alias("total_paid"),
            count_if(is_readmission).alias("readmission_claims"),
            sum_or_zero(when(is_readmission, col("billed_amount"))).alias(
                "readmission_billed"
            ),
            sum_or_zero(when(is_readmission, col("paid_amount"))).alias(
                "readmission_paid"
            ),
        )
    )


def get_top_diagnoses_by_payer(
    claims: DataFrame, diagnoses: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each payer's ``top_n`` main codes by total billed, breaking ties by ascending code."""
    totals = (
        claims_with_main_code(claims, diagnoses)
        .filter("billed_amount IS NOT NULL AND main_code IS NOT NULL")
        .groupBy("insurance_provider", "main_code")
        .agg(
            count("*").alias("claim_count"),
            total("billed_amount").alias("total_billed"),
        )
    )
    order_by = [desc("total_billed"), "main_code"]
    return top_n_per_group(totals, ["insurance_provider"], order_by, top_n).select(
        "insurance_provider", "rank_no", "main_code", "claim_count", "total_billed"
    )


def estimate_billed_percentiles(claims: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the p50, p90 and p99 billed amounts by payer and claim status.

    Each estimate is an observed amount with a relative rank error of at most about
    ``1 / accuracy``. Only a small quantile summary per task and group is shuffled.
    """
    percentiles = percentile_approx("billed_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        claims.filter("billed_amount IS NOT NULL")
        .groupBy("insurance_provider", "claim_status")
        .agg(
            count("*").alias("claim_count"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )
