"""Mean length of stay by primary diagnosis and admission type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from caremarts.functions.dates import length_of_stay
from caremarts.marts.coding import DIAGNOSIS_COLUMNS, PrimaryCodings


def with_length_of_stay(stays: DataFrame) -> DataFrame:
    """Add the length of stay as ``days``, dropping stays where either date is null."""
    return stays.withColumn("days", length_of_stay()).filter("days IS NOT NULL")


def los_by_diagnosis(
    stays: DataFrame, diagnoses: DataFrame, one_primary: bool = False
) -> DataFrame:
    """Compute the mean length of stay per diagnosis and admission type, rounded to one decimal.

    All stays with both dates are included, even if the dates are out of order. A stay is counted
    under each of its primary diagnoses unless ``one_primary`` is set.
    """
    return mean_lengths(stays, PrimaryCodings(diagnoses, one_primary))


def mean_lengths(stays: DataFrame, codings: PrimaryCodings) -> DataFrame:
    """Compute :func:`los_by_diagnosis` from ``codings`` shared with other marts."""
    stay_lengths = with_length_of_stay(stays).select(
        "encounter_id", "admission_type", "days", lit(1).alias("stays")
    )
    totals = codings.sum_by(stay_lengths, "admission_type", ["days", "stays"])
    mean = F.round(col("days") / col("stays"), 1)
    return totals.select(
        *DIAGNOSIS_COLUMNS, "admission_type", mean.alias("avg_length_of_stay_days")
    )
