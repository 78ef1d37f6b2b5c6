"""Daily admissions forecast, backtested on the last weeks of the data."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    dayofweek,
    explode,
    lit,
    try_divide,
    when,
)

from caremarts.schemas import ADMISSION_TYPES
from caremarts.sources.scratch import materialize

# Use whole weeks so that the compared periods contain the same weekdays.
_BASELINE_WINDOW_DAYS = 28
_YEAR_DAYS = 364

# Pseudo-count added to both prior-year periods to smooth the seasonal ratio for small hospitals.
_SEASONAL_PRIOR_WEIGHT = 100


def forecast_admissions(stays: DataFrame, days: int = 28) -> DataFrame:
    """Return ``forecast`` and ``actual_admissions`` per admission type for the last ``days`` days.

    Only data from before the forecast period is used. The forecast is the product of the type's
    four-week baseline mean, its day-of-week factor over the last year, and a seasonal factor. The
    seasonal factor is the prior year's ratio of the forecast period to the baseline period across
    all types, and defaults to 1 if there is not enough history.
    """
    if not 0 < days <= _YEAR_DAYS:
        raise ValueError(f"a forecast covers 1 to {_YEAR_DAYS} days")
    eligible_stays = stays.filter(col("admission_type").isin(ADMISSION_TYPES))
    daily_counts = materialize(
        eligible_stays.filter("admission_date IS NOT NULL")
        .groupBy("admission_type", "admission_date")
        .agg(count("*").alias("actual_admissions"))
    )

    # Day 0 is the first forecast day. The DataFrames below have fewer than 800 rows per type.
    min_offset = -_YEAR_DAYS - _BASELINE_WINDOW_DAYS
    history_start_sql = f"greatest(least(datediff(first_day, start), 0), {min_offset})"
    date_spine = (
        daily_counts.selectExpr(
            "min(admission_date) AS first_day",
            f"date_sub(max(admission_date), {days - 1}) AS start",
        )
        .filter("start IS NOT NULL")
        .selectExpr(
            "start", f"explode(sequence({history_start_sql}, {days - 1})) AS day_no"
        )
        .withColumn("admission_date", date_add("start", "day_no"))
        .withColumn("admission_type", explode(lit(ADMISSION_TYPES)))
    )
    series = date_spine.join(
        daily_counts, ["admission_type", "admission_date"], "left"
    ).fillna(0)

    def mean(start: int, end: int, window: WindowSpec) -> Column:
        in_period = col("day_no").between(start, end - 1)
        return avg(when(in_period, col("actual_admissions"))).over(window)

    overall = Window.partitionBy()
    by_type = Window.partitionBy("admission_type")
    by_weekday = Window.partitionBy("admission_type", dayofweek("admission_date"))
    baseline = coalesce(mean(-_BASELINE_WINDOW_DAYS, 0, by_type), lit(0.0))
    weekday_factor = try_divide(
        mean(-_YEAR_DAYS, 0, by_weekday), mean(-_YEAR_DAYS, 0, by_type)
    )
    smoothing = _SEASONAL_PRIOR_WEIGHT / (_BASELINE_WINDOW_DAYS * len(ADMISSION_TYPES))
    seasonal_factor = when(
        F.min("day_no").over(overall) == min_offset,
        (mean(-_YEAR_DAYS, days - _YEAR_DAYS, overall) + smoothing)
        / (mean(min_offset, -_YEAR_DAYS, overall) + smoothing),
    )
    forecast = (
        baseline
        * coalesce(weekday_factor, lit(1.0))
        * coalesce(seasonal_factor, lit(1.0))
    )
    return (
        series.withColumn("forecast", forecast)
        .filter("day_no >= 0")
        .select("admission_type", "admission_date", "actual_admissions", "forecast")
    )
