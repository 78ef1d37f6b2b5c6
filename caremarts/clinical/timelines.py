"""Patient timelines: admission history, care episodes and overlapping stays.

To avoid self-joins, stays are aggregated to one row per patient and day. Window functions run over
those rows, and the results are joined back to the stays by date. This limits skew: even for a
patient ID with millions of stays, a window partition has at most one row per calendar day.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    min_by,
    struct,
    unix_date,
    when,
)

from caremarts.clinical.occupancy import count_daily_movements
from caremarts.operators.joins import lookup
from caremarts.sources.scratch import materialize


def patient_day_window() -> WindowSpec:
    """Return a window partitioned by patient and ordered by ``day``, with range frames in days."""
    return Window.partitionBy("patient_id").orderBy(unix_date("day"))


def filter_completed_stays(stays: DataFrame) -> DataFrame:
    """Keep stays that have both dates, with the discharge on or after the admission."""
    return stays.filter("admission_date <= discharge_date")


def join_patient_day(
    stays: DataFrame, patient_days: DataFrame, date_col: str, *columns: str
) -> DataFrame:
    """Add ``columns`` from ``patient_days`` to each stay, joining on patient and ``date_col``."""
    daily_lookup = patient_days.select(
        "patient_id", col("day").alias(date_col), *columns
    )
    # Use a sort-merge join: patient days outnumber stays, which the planner's size estimate misses.
    return lookup(stays, daily_lookup.hint("merge"), ["patient_id", date_col])


def build_admission_timeline(stays: DataFrame) -> DataFrame:
    """Compute ``admissions_before`` and ``next_admission`` per patient admission or discharge day.

    Both columns exclude same-day admissions.
    """
    admission_day = when(col("admissions") > 0, col("day"))
    # Sort descending so that all later days form an expanding window frame.
    descending_window = Window.partitionBy("patient_id").orderBy(desc("day"))
    later_days_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    return count_daily_movements(stays, "patient_id").withColumns(
        {
            "admissions_before": F.sum("admissions").over(patient_day_window())
            - col("admissions"),
            "next_admission": F.min(admission_day).over(later_days_window),
        }
    )


def build_care_episodes(stays: DataFrame) -> DataFrame:
    """Merge each patient's completed stays into episodes where they overlap or share a date."""
    patient_days = (
        filter_completed_stays(stays)
        .groupBy("patient_id", col("admission_date").alias("day"))
        .agg(count("*").alias("stays"), F.max("discharge_date").alias("last_discharge"))
    )
    earlier_days_window = patient_day_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    gap = datediff("day", F.max("last_discharge").over(earlier_days_window))
    is_episode_start = expr("gap IS NULL OR gap > 0")
    return (
        patient_days.withColumn("gap", gap)
        .withColumn(
            "episode_no",
            count_if(is_episode_start).over(patient_day_window()).cast("int"),
        )
        .groupBy("patient_id", "episode_no")
        .agg(
            F.min("day").alias("start_date"),
            F.max("last_discharge").alias("end_date"),
            F.sum("stays").alias("stay_count"),
            min_by("gap", "day").alias("days_since_prev_episode"),
        )
    )


def find_overlapping_stays(stays: DataFrame) -> DataFrame:
    """Find stays that overlap another stay of the same patient by at least one night.

    ``overlap_count`` is the number of other stays admitted before this stay's discharge, minus
    those discharged on or before its admission.
    """
    overnight_stays = stays.filter("admission_date < discharge_date")
    running_totals = {
        "begun_before": F.sum("admissions").over(patient_day_window())
        - col("admissions"),
        "ended_by": F.sum("discharges").over(patient_day_window()),
    }
    patient_days = materialize(
        count_daily_movements(overnight_stays, "patient_id").withColumns(running_totals)
    )
    with_counts = join_patient_day(
        overnight_stays, patient_days, "discharge_date", "begun_before"
    )
    with_counts = join_patient_day(
        with_counts, patient_days, "admission_date", "ended_by"
    )
    return with_counts.selectExpr(
        "encounter_id", "patient_id", "begun_before - ended_by - 1 AS overlap_count"
    ).filter("overlap_count > 0")


def find_frequent_patients(
    stays: DataFrame, min_stays: int = 4, days: int = 365
) -> DataFrame:
    """Find patients with at least ``min_stays`` admissions in a rolling window of ``days`` days.

    The result includes the first qualifying date, the peak count and its earliest date.
    """
    rolling_admissions = F.sum("count").over(
        patient_day_window().rangeBetween(1 - days, 0)
    )
    return (
        stays.filter("admission_date IS NOT NULL")
        .groupBy("patient_id", col("admission_date").alias("day"))
        .count()
        .withColumn("load", rolling_admissions)
        .filter(col("load") >= min_stays)
        .groupBy("patient_id")
        .agg(
            F.min("day").alias("first_qualified"),
            F.max("load").alias("peak_stays"),
            min_by("day", struct(-col("load"), "day")).alias("peak_date"),
        )
    )
