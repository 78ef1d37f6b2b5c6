"""Matched cohorts for studying factors that affect readmission risk."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    struct,
    unix_date,
)

from caremarts.marts.coding import stays_with_main_code
from caremarts.marts.facts import with_patient
from caremarts.operators.joins import lookup
from caremarts.operators.matching import match_within_caliper
from caremarts.sources.scratch import ScratchTable, cleans_up, materialize

_log = logging.getLogger(__name__)

# Discharge dispositions that define the cases (aftercare) and the controls (home).
AFTERCARE = ["Skilled Nursing Facility", "Rehab"]
HOME = "Home"


@cleans_up
def aftercare_matched_cohort(
    stays: DataFrame,
    patients: DataFrame,
    diagnoses: DataFrame,
    horizon: Column,
    max_age_gap_days: int = 1826,
    days: int = 30,
) -> DataFrame:
    """Match patients discharged to aftercare 1:1 with controls discharged home, maximizing pairs.

    Each patient's index stay is their first discharge and needs at least ``days`` days of
    follow-up. Pairs match exactly on main code and admission type, with birth dates at most
    ``max_age_gap_days`` apart. A patient is flagged as readmitted if another stay began 1 to
    ``days`` days after the index discharge. Logs match counts and readmission rates.
    """
    is_case = col("discharge_disposition").isin(AFTERCARE)
    eligible_stays = _get_index_stays(stays, horizon, days).filter(
        is_case | (col("discharge_disposition") == HOME)
    )
    enriched_stays = with_patient(
        stays_with_main_code(eligible_stays, diagnoses), patients, "date_of_birth"
    )
    strata = ["main_code", "admission_type"]
    candidates = ScratchTable(
        enriched_stays.dropna(subset=["main_code", "date_of_birth"]).select(
            col("encounter_id").alias("id"),
            is_case.alias("is_case"),
            unix_date("date_of_birth").cast("bigint").alias("value"),
            *strata,
            "readmitted",
        ),
        cases=count_if("is_case"),
    )
    pairs = match_within_caliper(candidates.rows, strata, max_age_gap_days)
    roles = ["case", "control"]
    for role in roles:
        outcomes = candidates.rows.selectExpr(
            f"id AS {role}_id", f"readmitted AS {role}_readmitted"
        )
        pairs = pairs.join(outcomes, f"{role}_id")
    cohort = ScratchTable(
        pairs.selectExpr(
            *(f"{role}_id AS {role}_encounter_id" for role in roles),
            *(f"{role}_readmitted" for role in roles),
        ),
        matched_cases=count("*"),
        **{
            f"{role}_readmission_rate": expr(f"avg(int({role}_readmitted))")
            for role in roles
        },
    )
    unmatched_count = candidates.metrics["cases"] - cohort.metrics["matched_cases"]
    _log.info(
        "aftercare cohort: %s", {"unmatched_cases": unmatched_count, **cohort.metrics}
    )
    return cohort.rows


def _get_index_stays(stays: DataFrame, horizon: Column, days: int) -> DataFrame:
    """Return each patient's first discharge, if follow-up is complete, with a readmission flag."""
    stay_struct = struct(
        "discharge_date", "encounter_id", "admission_type", "discharge_disposition"
    )
    stays = materialize(
        stays.select("patient_id", "admission_date", stay_struct.alias("stay"))
    )
    index_stays = materialize(
        stays.filter("stay.discharge_date IS NOT NULL")
        .groupBy("patient_id")
        .agg(F.min("stay").alias("first"))
        .select("patient_id", "first.*")
        .filter(datediff(horizon, "discharge_date") >= days)
    )
    readmitted_patients = (
        lookup(stays, index_stays, ["patient_id"], "inner")
        .filter("stay.encounter_id != encounter_id")
        .filter(datediff("admission_date", "discharge_date").between(1, days))
        .selectExpr("patient_id", "true AS readmitted")
        .distinct()
    )
    return index_stays.join(readmitted_patients, "patient_id", "left").fillna(
        False, ["readmitted"]
    )
