"""Hospital occupancy: bed nights, daily census, monthly trends and point-in-time snapshots."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    lag,
    lit,
    sequence,
    trunc,
    try_divide,
)

from caremarts.functions.dates import length_of_stay
from caremarts.marts.facts import with_provider
from caremarts.marts.readmissions import STAY_DATE_COLUMNS
from caremarts.operators.rows import (
    fill_missing_periods,
    sum_by_key,
    mask_when,
    repeat_rows,
)
from caremarts.sources.scratch import materialize


def get_stays_as_of(stays: DataFrame, as_of_date: datetime.date) -> DataFrame:
    """Return stays admitted by ``as_of_date``, masking discharge fields if still open then."""
    is_open = coalesce(col("discharge_date") > as_of_date, lit(True))
    admitted_stays = stays.filter(col("admission_date") <= as_of_date).select(
        *STAY_DATE_COLUMNS, "discharge_disposition", is_open.alias("is_open")
    )
    return mask_when(
        admitted_stays, col("is_open"), ["discharge_date", "discharge_disposition"]
    )


def explode_bed_nights(stays: DataFrame) -> DataFrame:
    """Explode each completed stay into one row per night, excluding the discharge date."""
    night_date = date_add("admission_date", col("night_no") - 1)
    nights = repeat_rows(stays, length_of_stay(), "night_no")
    return nights.select(
        "encounter_id", "night_no", "patient_id", night_date.alias("night_date")
    )


def count_daily_movements(stays: DataFrame, key: str) -> DataFrame:
    """Count ``admissions`` and ``discharges`` per ``key`` and ``day``, omitting days with none."""
    movements_expr = """inline(array(
        struct(admission_date AS day, 1 AS admissions, 0 AS discharges),
        struct(discharge_date AS day, 0 AS admissions, 1 AS discharges)))"""
    movements = stays.selectExpr(key, movements_expr).filter("day IS NOT NULL")
    return sum_by_key(movements, [key, "day"], ["admissions", "discharges"])


def compute_daily_census(stays: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute admissions, discharges and midnight bed occupancy per department and day.

    Dates range from the first admission to the last. Occupancy is a running total of admissions
    minus discharges, so each stay produces at most two rows regardless of its length.
    """
    valid_stays = stays.filter(
        "admission_date <= coalesce(discharge_date, admission_date)"
    )
    department_stays = with_provider(valid_stays, providers, "department")
    movements = materialize(count_daily_movements(department_stays, "department"))
    admission_days = movements.filter("admissions > 0")
    first_day = admission_days.agg(F.min("day")).scalar()
    last_day = admission_days.agg(F.max("day")).scalar()

    movements_in_range = movements.filter(col("day") <= last_day)
    gap_filled = fill_missing_periods(
        movements_in_range, ["department"], "day", sequence(first_day, last_day)
    )
    cumulative_window = Window.partitionBy("department").orderBy("day")
    occupied = F.sum(col("admissions") - col("discharges")).over(cumulative_window)
    return gap_filled.withColumn("occupied", occupied).withColumnRenamed(
        "day", "census_date"
    )


def compute_monthly_admission_trend(stays: DataFrame) -> DataFrame:
    """Count monthly admissions by type, with a 3-month moving average and year-over-year change."""
    monthly_counts = materialize(
        stays.filter("admission_date IS NOT NULL")
        .groupBy(
            "admission_type", trunc("admission_date", "month").alias("month_start")
        )
        .agg(count("*").alias("admissions"))
    )
    all_months = monthly_counts.selectExpr(
        "sequence(min(month_start), max(month_start), INTERVAL 1 MONTH)"
    ).scalar()
    month_window = Window.partitionBy("admission_type").orderBy("month_start")
    return fill_missing_periods(
        monthly_counts, ["admission_type"], "month_start", all_months
    ).withColumns(
        {
            "avg_3_months": avg("admissions").over(month_window.rowsBetween(-2, 0)),
            "yearly_change": try_divide(
                "admissions", lag("admissions", 12).over(month_window)
            )
            - 1,
        }
    )
