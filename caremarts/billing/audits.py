"""Billing audits that detect duplicate claims and outlier billed amounts."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, log

from caremarts.marts.coding import claims_with_main_code
from caremarts.operators.joins import lookup
from caremarts.operators.quantiles import exact_quantiles
from caremarts.schemas import DERIVED_AMOUNT
from caremarts.sources.scratch import materialize


def find_duplicate_claims(claims: DataFrame) -> DataFrame:
    """Return claims with the same encounter, payer and billed amount as an earlier claim.

    Each row includes the original claim ID. ``paid_twice`` is true if both the duplicate and an
    earlier claim in its group were paid.
    """
    duplicate_keys = ["encounter_id", "billed_amount", "insurance_provider"]
    billed_claims = claims.filter("billed_amount IS NOT NULL")
    duplicate_groups = (
        billed_claims.groupBy(*duplicate_keys)
        .agg(
            expr("count(*) AS copies"),
            expr("min(claim_id) AS original_claim_id"),
            expr("min(claim_id) FILTER (WHERE paid_amount > 0) AS first_paid_id"),
        )
        .filter("copies > 1")
    )
    return (
        lookup(billed_claims, duplicate_groups, duplicate_keys, "inner")
        .filter("claim_id > original_claim_id")
        .selectExpr(
            "claim_id",
            "original_claim_id",
            "encounter_id",
            "billed_amount",
            "coalesce(paid_amount > 0 AND first_paid_id < claim_id, false) AS paid_twice",
        )
    )


def find_billing_outliers(
    claims: DataFrame, diagnoses: DataFrame, min_claims: int = 10
) -> DataFrame:
    """Return claims whose billed amount exceeds Q3 + 3 * IQR for their main diagnosis code.

    Quartiles are exact and use positive amounts only. Codes need at least ``min_claims`` claims.
    """
    coded_claims = claims_with_main_code(claims.filter("billed_amount > 0"), diagnoses)
    billed_claims = materialize(
        coded_claims.select("claim_id", "main_code", "billed_amount")
    )
    # Log-scale buckets 1% wide cover every possible amount with fewer than 3,000 buckets.
    bucket = floor(log("billed_amount") * 100)
    quartiles = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    upper_fences = (
        exact_quantiles(
            billed_claims, ["main_code"], "billed_amount", bucket, quartiles
        )
        .filter(col("group_size") >= min_claims)
        .select(
            "main_code",
            expr("q3 + 3 * (q3 - q1)").cast(DERIVED_AMOUNT).alias("upper_fence"),
        )
    )
    return lookup(billed_claims, upper_fences, ["main_code"], "inner").filter(
        "billed_amount > upper_fence"
    )
