"""Outstanding receivables: the billing backlog and the pending claims aging report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, datediff, expr, isnull, lit, when

from caremarts.functions.money import sum_or_zero
from caremarts.operators.joins import lookup

# Maps each aging report column to its SQL predicate on age in days.
AGE_BUCKETS = {
    "up_to_30": "age <= 30",
    "days_31_to_90": "age BETWEEN 31 AND 90",
    "days_91_to_365": "age BETWEEN 91 AND 365",
    "over_365": "age > 365",
    "undated": "age IS NULL",
}


def find_billing_backlog(
    stays: DataFrame, diagnoses: DataFrame, claims: DataFrame, as_of_date: Column
) -> DataFrame:
    """Return discharged stays missing a diagnosis or a claim, with days since discharge."""
    coded_encounters = (
        diagnoses.select("encounter_id").distinct().withColumn("is_coded", lit(True))
    )
    billed_encounters = (
        claims.select("encounter_id").distinct().withColumn("is_billed", lit(True))
    )
    return (
        stays.filter("discharge_date IS NOT NULL")
        .join(coded_encounters, "encounter_id", "left")
        .join(billed_encounters, "encounter_id", "left")
        .select(
            "encounter_id",
            "discharge_date",
            isnull("is_coded").alias("is_uncoded"),
            isnull("is_billed").alias("is_unbilled"),
            datediff(as_of_date, "discharge_date").alias("days_waiting"),
        )
        .filter("is_uncoded OR is_unbilled")
    )


def compute_pending_claims_aging(
    claims: DataFrame, stays: DataFrame, as_of_date: Column
) -> DataFrame:
    """Sum each payer's pending billed amounts into aging buckets by days since discharge."""
    pending_claims = claims.filter("claim_status = 'Pending'")
    bucket_totals = [
        sum_or_zero(when(expr(condition), col("billed_amount"))).alias(name)
        for name, condition in AGE_BUCKETS.items()
    ]
    return (
        lookup(
            pending_claims,
            stays.select("encounter_id", "discharge_date"),
            ["encounter_id"],
        )
        .withColumn("age", datediff(as_of_date, "discharge_date"))
        .groupBy("insurance_provider")
        .agg(count("*").alias("pending_claims"), *bucket_totals)
    )
