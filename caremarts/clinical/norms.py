"""Length-of-stay and admission benchmarks, with observed-versus-expected comparisons."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    countDistinct,
    date_add,
    expr,
    first,
    floor,
    sqrt,
    try_divide,
    year,
)

from caremarts.marts.coding import stays_with_main_code
from caremarts.marts.lengths import with_length_of_stay
from caremarts.operators.joins import lookup
from caremarts.operators.quantiles import cumulative_histogram, histogram_quantile
from caremarts.sources.scratch import cleans_up, materialize

_CASE_MIX_KEYS = ["main_code", "admission_type"]


@cleans_up
def expected_discharge_dates(stays: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Estimate each open stay's discharge date from its case-mix group's mean length of stay."""
    coded_stays = stays_with_main_code(
        stays.filter("admission_date IS NOT NULL"), diagnoses
    )
    coded_stays = materialize(
        coded_stays["encounter_id", "admission_date", "discharge_date", *_CASE_MIX_KEYS]
    )
    expected_los = (
        with_length_of_stay(coded_stays)
        .groupBy(*_CASE_MIX_KEYS)
        .agg(F.round(avg("days")).cast("int").alias("expected_days"))
    )
    return lookup(
        coded_stays.filter("discharge_date IS NULL"), expected_los, _CASE_MIX_KEYS
    ).select(
        "encounter_id",
        "admission_date",
        "expected_days",
        date_add("admission_date", "expected_days").alias("expected_discharge_date"),
    )


def compute_los_distribution(stays: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Compute length-of-stay statistics and exact percentiles per main code and admission type."""
    coded_stays = stays_with_main_code(with_length_of_stay(stays), diagnoses)
    days = col("days")
    count = col("count")
    group_size = col("group_size")
    mean = F.sum(days * count).over(Window.partitionBy(*_CASE_MIX_KEYS)) / group_size
    sum_squared_deviations = F.sum(count * (days - col("mean")) ** 2)
    return (
        cumulative_histogram(coded_stays, _CASE_MIX_KEYS, "days")
        .withColumn("mean", mean)
        .groupBy(*_CASE_MIX_KEYS)
        .agg(
            F.sum(count).alias("stay_count"),
            first("mean").alias("avg_days"),
            sqrt(try_divide(sum_squared_deviations, F.sum(count) - 1)).alias(
                "stddev_days"
            ),
            histogram_quantile("days", Fraction(1, 2)).alias("median_days"),
            histogram_quantile("days", Fraction(9, 10)).alias("p90_days"),
            F.max(days).alias("max_days"),
        )
    )


@cleans_up
def provider_scorecard(
    providers: DataFrame, stays: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Compare each provider's mean length of stay with the hospital mean for the same main codes.

    A ``los_index`` above 1 means longer stays than the provider's case mix predicts.
    """
    coded_stays = stays_with_main_code(
        with_length_of_stay(stays).filter("days >= 0"), diagnoses
    )
    stay_lengths = materialize(
        coded_stays.select("attending_provider_id", "patient_id", "main_code", "days")
    )
    avg_los_by_code = materialize(
        stay_lengths.groupBy("main_code").agg(avg("days").alias("norm"))
    )
    provider_stats = (
        lookup(stay_lengths, avg_los_by_code, ["main_code"])
        .groupBy(col("attending_provider_id").alias("provider_id"))
        .agg(
            F.count("*").alias("stay_count"),
            countDistinct("patient_id").alias("patient_count"),
            avg("days").alias("avg_days"),
            avg("norm").alias("expected_days"),
        )
    )
    return (
        providers.select("provider_id")
        .join(provider_stats, "provider_id", "left")
        .fillna(0, ["stay_count", "patient_count"])
        .withColumn("los_index", try_divide("avg_days", "expected_days"))
    )


def compute_standardized_admission_rates(
    patients: DataFrame, stays: DataFrame
) -> DataFrame:
    """Compare observed and expected stays per state, standardized by birth decade and gender."""
    stratum_keys = ["decade", "gender"]
    state_stratum_counts = (
        patients.join(stays.groupBy("patient_id").count(), "patient_id", "left")
        .withColumn("decade", floor(year("date_of_birth") / 10))
        .groupBy("state", *stratum_keys)
        .agg(F.count("*").alias("patients"), expr("sum(coalesce(count, 0)) AS stays"))
    )
    reference_rates = state_stratum_counts.groupBy(*stratum_keys).agg(
        expr("sum(stays) / sum(patients) AS norm")
    )
    return (
        lookup(state_stratum_counts, reference_rates, stratum_keys)
        .groupBy("state")
        .agg(
            expr("sum(patients) AS patient_count"),
            expr("sum(stays) AS observed_stays"),
            expr("sum(patients * norm) AS expected_stays"),
        )
        .withColumn("admission_ratio", try_divide("observed_stays", "expected_stays"))
    )
