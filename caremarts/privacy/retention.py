"""Data retention: purge the records of patients whose care ended before a cutoff."""

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, coalesce, col, lit

from caremarts.functions.dates import cast_date
from caremarts.operators.joins import lookup
from caremarts.operators.rows import union_batches
from caremarts.plans.refresh import reset_update_log
from caremarts.sources.parquet import write_and_reload
from caremarts.sources.scratch import ScratchTable, cleans_up, materialize
from caremarts.sources.zones import Zone, check_write_complete

PRIMARY_KEYS = {
    "patients": "patient_id",
    "encounters": "encounter_id",
    "diagnoses": "diagnosis_id",
    "claims": "claim_id",
}


@cleans_up
def expired_records(
    staged: Mapping[str, DataFrame], cutoff: datetime.date
) -> DataFrame:
    """Return the ``table_name`` and ``row_id`` of every record of an inactive patient.

    A patient is inactive if they have stays, all were discharged before ``cutoff``, and none of
    their claims is pending. A claim belongs to both its own patient and the patient of its stay.
    """
    stays = staged["encounters"]
    stay_patients = stays.selectExpr("encounter_id", "patient_id AS stay_patient_id")
    patient_ids_expr = (
        "explode(array_distinct(array_compact(array(patient_id, stay_patient_id))))"
    )
    claims = materialize(
        lookup(staged["claims"], stay_patients, ["encounter_id"]).selectExpr(
            "claim_id", "claim_status", f"{patient_ids_expr} AS patient_id"
        )
    )
    ended_before_cutoff = coalesce(
        cast_date(col("discharge_date")) < cutoff, lit(False)
    )
    pending = claims.filter("claim_status = 'Pending'").select("patient_id").distinct()
    inactive = materialize(
        stays.groupBy("patient_id")
        .agg(bool_and(ended_before_cutoff).alias("is_over"))
        .filter("is_over")
        .join(pending, "patient_id", "left_anti")
    )
    patient_tables = {
        "patients": staged["patients"],
        "encounters": stays,
        "claims": claims,
    }
    expired = {
        name: df.join(inactive, "patient_id", "semi")
        for name, df in patient_tables.items()
    }
    expired["diagnoses"] = staged["diagnoses"].join(
        expired["encounters"], "encounter_id", "semi"
    )
    expired_keys = (
        df.selectExpr(f"'{name}' AS table_name", f"{PRIMARY_KEYS[name]} AS row_id")
        for name, df in expired.items()
    )
    return union_batches(*expired_keys).distinct()


def purge_expired_records(
    staging: Zone, cutoff: datetime.date, log_path: str
) -> DataFrame:
    """Log the expired records, delete them from the staged tables and return the purge log.

    If the purge is interrupted, the curated job rejects the zone until it is staged again.
    """
    for name in PRIMARY_KEYS:
        check_write_complete(staging.spark, staging.database, name)
    staged = {name: staging.table(name) for name in PRIMARY_KEYS}
    purge_log = write_and_reload(expired_records(staged, cutoff), log_path)
    with staging.writing(f"purged-before-{cutoff}", *PRIMARY_KEYS):
        for name, key in PRIMARY_KEYS.items():
            expired = purge_log.filter(col("table_name") == name).selectExpr(
                f"row_id AS {key}"
            )
            retained = ScratchTable(staged[name].join(expired, key, "left_anti"))
            reset_update_log(staging, name)
            staging.replace(name, retained.rows)
            retained.discard()
    return purge_log
