"""Readmission flags based on the days since the patient's previous discharge.

The flag is a simple date rule. It is set on the readmission rather than the index stay, considers
only the immediately preceding stay, and is not a regulatory readmission measure.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from caremarts.functions.dates import flag_within, gap_days
from caremarts.operators.ordering import Ordering

# Orders each patient's stays by admission date, nulls first, with encounter_id as the tiebreaker.
PATIENT_STAY_ORDERING = Ordering(
    ["patient_id"], ["admission_date", "encounter_id"], row_id="encounter_id"
)

STAY_DATE_COLUMNS = ["encounter_id", "patient_id", "admission_date", "discharge_date"]


def _with_days_since_discharge(stays: DataFrame) -> DataFrame:
    lagged = PATIENT_STAY_ORDERING.with_previous(
        stays.select(*STAY_DATE_COLUMNS), prev_discharge_date="discharge_date"
    )
    gap = gap_days("admission_date", "prev_discharge_date")
    return lagged.withColumn("days_since_prev_discharge", gap)


def _readmission_flag(days: int, min_gap: int | None) -> Column:
    flag = flag_within(col("days_since_prev_discharge"), days, min_gap)
    return flag.alias(f"is_{days}_day_readmission")


def readmission_risk(
    stays: DataFrame, days: int = 30, min_gap: int | None = None
) -> DataFrame:
    """Return each stay with the previous discharge date, the gap in days and a readmission flag.

    A stay is flagged if the gap is at most ``days``. A stay that overlaps the previous one has a
    negative gap and is also flagged, unless ``min_gap`` is 0. If the previous stay is still open,
    the gap is null and the stay is not flagged.
    """
    return _with_days_since_discharge(stays).select(
        "*", _readmission_flag(days, min_gap)
    )


def flag_readmission_windows(
    stays: DataFrame, windows: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Return each stay with one readmission flag per window. Overlapping stays are not flagged."""
    flags = [_readmission_flag(days, min_gap=0) for days in windows]
    return _with_days_since_discharge(stays).select(
        "encounter_id", "patient_id", "days_since_prev_discharge", *flags
    )


def filter_readmitted_stays(readmission_mart: DataFrame) -> DataFrame:
    """Return the stays flagged as 30-day readmissions."""
    return readmission_mart.filter("is_30_day_readmission")


def count_readmissions(readmission_mart: DataFrame) -> DataFrame:
    """Return a single row with the total and flagged stay counts."""
    return readmission_mart.agg(
        count("*").alias("total_stays"),
        count_if("is_30_day_readmission").alias("flagged_stays"),
    )
