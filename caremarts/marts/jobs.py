"""Jobs that each build a single curated table directly from the raw tables."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from caremarts.marts import coding, costs, facts, lengths, readmissions
from caremarts.raw import RawTables
from caremarts.sources.parquet import scan_parquet, write_parquet
from caremarts.sources.scratch import resolve_output_dir

_logger = logging.getLogger(__name__)


def _write_mart(
    name: str, mart: DataFrame, output_dir: str | None, **metrics: Column
) -> DataFrame:
    """Overwrite a mart's Parquet directory, log its metrics, and read it back."""
    spark = mart.sparkSession
    path = f"{resolve_output_dir(spark, output_dir)}/{name}"
    _logger.info("%s: %s", name, write_parquet(mart, path, rows=count("*"), **metrics))
    return scan_parquet(spark, path, mart.schema)


def readmission_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = 30,
    min_gap: int | None = None,
) -> DataFrame:
    """Write each stay with the patient's previous discharge, the gap and a readmission flag."""
    mart = readmissions.readmission_risk(
        RawTables(spark, data_dir).stays(), days, min_gap
    )
    return _write_mart(
        "readmission_risk", mart, output_dir, flagged=count_if(mart.columns[-1])
    )


def readmission_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readmissions within 7, 30 and 90 days. Overlapping stays are not flagged."""
    return readmissions.flag_readmission_windows(RawTables(spark, data_dir).stays())


def readmitted_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stays flagged as 30-day readmissions."""
    risk = readmissions.readmission_risk(RawTables(spark, data_dir).stays())
    return readmissions.filter_readmitted_stays(risk)


def readmission_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all stays and those flagged as 30-day readmissions."""
    risk = readmissions.readmission_risk(RawTables(spark, data_dir).stays())
    return readmissions.count_readmissions(risk)


def primary_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diagnoses that the cost and length-of-stay marts treat as primary."""
    return coding.filter_primary_diagnoses(RawTables(spark, data_dir)["diagnoses"])


def claims_with_diagnosis(
    spark: SparkSession, data_dir: str, one_primary: bool = False
) -> DataFrame:
    """Join each claim to its stay's primary diagnoses, as in the cost mart."""
    raw = RawTables(spark, data_dir)
    return coding.claims_with_diagnosis(raw["claims"], raw["diagnoses"], one_primary)


def cost_mart_detail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the claim-diagnosis pairs underlying the cost mart, for drill-down."""
    raw = RawTables(spark, data_dir)
    detail = coding.cost_mart_detail(raw["claims"], raw["diagnoses"])
    return _write_mart("cost_mart_detail", detail, output_dir)


def encounters_with_diagnosis(
    spark: SparkSession, data_dir: str, one_primary: bool = False
) -> DataFrame:
    """Join each stay to its primary diagnoses, as in the length-of-stay mart."""
    raw = RawTables(spark, data_dir)
    return coding.stays_with_diagnosis(raw.stays(), raw["diagnoses"], one_primary)


def claims_cost_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    one_primary: bool = False,
) -> DataFrame:
    """Write billed, allowed and paid totals by primary diagnosis and payer."""
    raw = RawTables(spark, data_dir)
    mart = costs.claims_cost_summary(raw["claims"], raw["diagnoses"], one_primary)
    return _write_mart("claims_cost_summary", mart, output_dir)


def claims_cost_one_primary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims by main diagnosis and payer, counting every claim exactly once."""
    raw = RawTables(spark, data_dir)
    return costs.summarize_costs_by_main_diagnosis(raw["claims"], raw["diagnoses"])


def los_by_diagnosis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    one_primary: bool = False,
) -> DataFrame:
    """Write the average length of stay in days by primary diagnosis and admission type."""
    raw = RawTables(spark, data_dir)
    mart = lengths.los_by_diagnosis(raw.stays(), raw["diagnoses"], one_primary)
    return _write_mart("los_by_diagnosis", mart, output_dir)


def stay_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one denormalized row per stay for reporting tools, joining all five raw tables."""
    raw = RawTables(spark, data_dir)
    mart = facts.stay_facts(
        raw.stays(), raw["patients"], raw["providers"], raw["diagnoses"], raw["claims"]
    )
    return _write_mart("stay_facts", mart, output_dir)


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each registered patient's stays, conditions and costs."""
    raw = RawTables(spark, data_dir)
    return facts.patient_summary(
        raw["patients"], raw.stays(), raw["diagnoses"], raw["claims"]
    )
