"""Readmission rates and time to readmission, measured from the index stay."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    product,
)

from caremarts.clinical.timelines import (
    build_admission_timeline,
    filter_completed_stays,
    join_patient_day,
)
from caremarts.functions.dates import flag_within, gap_days
from caremarts.marts.coding import stays_with_main_code


def index_stays(
    stays: DataFrame, timeline: DataFrame, observation_end: Column, days: int = 30
) -> DataFrame:
    """Return completed stays with at least ``days`` days of follow-up by ``observation_end``.

    ``readmitted`` is true if ``timeline`` (see :func:`build_admission_timeline`) has an admission
    1 to ``days`` days after discharge.
    """
    eligible_stays = filter_completed_stays(stays).filter(
        datediff(observation_end, "discharge_date") >= days
    )
    readmitted = flag_within(gap_days("next_admission", "discharge_date"), days)
    with_next_admission = join_patient_day(
        eligible_stays, timeline, "discharge_date", "next_admission"
    )
    return with_next_admission.withColumn("readmitted", readmitted).drop(
        "next_admission"
    )


def compute_readmission_rates_by_diagnosis(
    stays: DataFrame, diagnoses: DataFrame, observation_end: Column, days: int = 30
) -> DataFrame:
    """Compute the rate of readmission within ``days`` days of discharge for each main code."""
    coded_stays = stays_with_main_code(stays, diagnoses)
    return (
        index_stays(coded_stays, build_admission_timeline(stays), observation_end, days)
        .groupBy("main_code")
        .agg(
            count("*").alias("index_stays"), count_if("readmitted").alias("readmitted")
        )
        .withColumn("readmission_rate", col("readmitted") / col("index_stays"))
    )


def estimate_time_to_readmission(
    stays: DataFrame, observation_end: Column
) -> DataFrame:
    """Estimate Kaplan-Meier curves of days to readmission per discharge disposition.

    Stays without a readmission are right-censored at ``observation_end``.
    """
    eligible_stays = filter_completed_stays(stays).filter(
        col("discharge_date") < observation_end
    )
    duration = gap_days(coalesce("next_admission", observation_end), "discharge_date")
    duration_counts = (
        join_patient_day(
            eligible_stays,
            build_admission_timeline(stays),
            "discharge_date",
            "next_admission",
        )
        .withColumn("day_no", duration)
        .groupBy("discharge_disposition", "day_no")
        .agg(count("*").alias("ended"), count("next_admission").alias("returned"))
    )
    window = Window.partitionBy("discharge_disposition")
    survival_probability = product(1 - col("returned") / col("at_risk")).over(
        window.orderBy("day_no")
    )
    return (
        duration_counts.withColumn(
            "at_risk", F.sum("ended").over(window.orderBy(desc("day_no")))
        )
        .filter("returned > 0")
        .select("discharge_disposition", "day_no", "at_risk", "returned")
        .withColumn("still_out_share", survival_probability)
    )
