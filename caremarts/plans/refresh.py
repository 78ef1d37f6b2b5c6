"""The two refresh jobs, raw to staging and staging to curated, and the pipeline that chains them.

Each job fully overwrites its tables, so reruns are idempotent, even after an interruption. The
tables of a job are independent and are written concurrently.
"""

import logging
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from caremarts.marts.coding import PrimaryCodings
from caremarts.marts.costs import compute_cost_totals
from caremarts.marts.lengths import mean_lengths
from caremarts.marts.readmissions import readmission_risk
from caremarts.operators.rows import conform_to_schema
from caremarts.quality.profiles import count_table_rows
from caremarts.raw import RawTables
from caremarts.schemas import CSV_TABLES, SNAPSHOT_TABLES, STAGED_TABLES
from caremarts.sources.csv import scan_csv
from caremarts.sources.files import read_marker, write_marker
from caremarts.sources.zones import Zone, check_write_complete, scan_table
from caremarts.staging.cleaning import (
    parse_discharges,
    stage_encounters,
    stage_patients,
)

_logger = logging.getLogger(__name__)

RAW_FORMATS = ("parquet", "csv", "catalog")
MART_INPUTS = ("encounters", "claims", "diagnoses")


class StagedCounts(NamedTuple):
    """Rows read and rows written for one staged table."""

    raw_rows: int
    staged_rows: int


def _run_concurrently(spark: SparkSession, *tasks: Callable[[], dict]) -> dict:
    """Run tasks concurrently, so small tables use idle cluster capacity, and merge the results."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return {
        name: value for future in futures for name, value in future.result().items()
    }


def read_raw(spark: SparkSession, source: str, raw_format: str) -> dict[str, DataFrame]:
    """Read the five raw tables from a Parquet or CSV directory, or from a catalog database."""
    if raw_format == "parquet":
        return RawTables(spark, source).snapshot()
    if raw_format == "catalog":
        return {name: scan_table(spark, source, name) for name in SNAPSHOT_TABLES}
    if raw_format == "csv":
        read_tasks = (partial(_read_csv, spark, source, name) for name in CSV_TABLES)
        return _run_concurrently(spark, *read_tasks)
    raise ValueError(f"the raw format must be one of {RAW_FORMATS}, not {raw_format!r}")


def _read_csv(spark: SparkSession, folder: str, name: str) -> dict[str, DataFrame]:
    return {name: scan_csv(spark, f"{folder}/{name}.csv", CSV_TABLES[name])}


def reset_update_log(staging: Zone, name: str) -> None:
    """Start a new update log before an overwrite, so later updates build on the new table."""
    write_marker(
        staging.spark, staging.path(f"_updates/{name}/_SNAPSHOT"), uuid.uuid4().hex
    )


def get_update_log_path(staging: Zone, name: str) -> str:
    """Return the path of a staged table's current update log."""
    snapshot_id = read_marker(staging.spark, staging.path(f"_updates/{name}/_SNAPSHOT"))
    return staging.path(f"_updates/{name}/{snapshot_id or 'first'}")


def run_staging(
    raw: Mapping[str, DataFrame], staging: Zone, run_id: str | None = None
) -> dict[str, StagedCounts]:
    """Stage each ``raw`` table. Patients and encounters are cleaned; the others pass through."""

    def write_table(name: str, df: DataFrame) -> int:
        reset_update_log(staging, name)
        # A catalog may have inferred different types, such as doubles for amounts.
        return staging.replace(name, conform_to_schema(df, STAGED_TABLES[name]))["rows"]

    def stage_table(name: str) -> dict[str, StagedCounts]:
        if name != "encounters":
            rows_written = write_table(
                name, stage_patients(raw[name]) if name == "patients" else raw[name]
            )
            return {name: StagedCounts(rows_written, rows_written)}
        # Sum the duplicate counts after the shuffle, where a retried task is counted only once.
        observation = Observation()
        observed = stage_encounters(raw[name], "copies").observe(
            observation, F.sum("copies").alias("rows")
        )
        rows_written = write_table(name, observed)
        return {name: StagedCounts(observation.get["rows"] or 0, rows_written)}

    with staging.writing(run_id or staging.spark.sparkContext.applicationId, *raw):
        counts = _run_concurrently(
            staging.spark, *(partial(stage_table, name) for name in raw)
        )
    _logger.info("staged into %s: %s", staging.location, counts)
    return counts


def run_curated(staging_database: str, curated: Zone) -> dict[str, int]:
    """Rebuild the three marts from a catalog database, without modifying that database.

    Returns the row counts of inputs, marts and flagged stays.
    """
    spark = curated.spark
    for name in MART_INPUTS:
        check_write_complete(spark, staging_database, name)
    inputs = {name: scan_table(spark, staging_database, name) for name in MART_INPUTS}
    stays = parse_discharges(inputs["encounters"])

    def count_inputs() -> dict[str, int]:
        return dict(count_table_rows(inputs).collect())

    def write_readmissions() -> dict[str, int]:
        flagged = count_if("is_30_day_readmission")
        counts = curated.replace(
            "readmission_risk", readmission_risk(stays), flagged=flagged
        )
        return {
            "readmission_risk": counts["rows"],
            "flagged_readmissions": counts["flagged"],
        }

    def write_mart(name: str, mart: DataFrame) -> dict[str, int]:
        return {name: curated.replace(name, mart)["rows"]}

    def write_diagnosis_marts() -> dict[str, int]:
        codings = PrimaryCodings(inputs["diagnoses"])
        return _run_concurrently(
            spark,
            lambda: write_mart(
                "claims_cost_summary", compute_cost_totals(inputs["claims"], codings)
            ),
            lambda: write_mart("los_by_diagnosis", mean_lengths(stays, codings)),
        )

    counts = _run_concurrently(
        spark, count_inputs, write_readmissions, write_diagnosis_marts
    )
    _logger.info("curated into %s: %s", curated.location, counts)
    return counts


def run_refresh(
    source: str,
    raw_format: str,
    staging: Zone,
    curated: Zone,
    run_id: str | None = None,
) -> dict[str, int]:
    """Stage the raw tables, then build the marts from the staged tables.

    A restart with the same ``run_id`` skips staging if it had already completed. Without a
    ``run_id``, both steps always run.
    """
    if run_id and all(staging.edition(name) == run_id for name in STAGED_TABLES):
        for name, schema in STAGED_TABLES.items():
            staging.register(name, schema)
    else:
        run_staging(read_raw(staging.spark, source, raw_format), staging, run_id)
    return run_curated(staging.database, curated)
