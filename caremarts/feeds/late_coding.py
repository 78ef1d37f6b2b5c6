"""Late-arriving coding sheets: lists of diagnoses received after the stay record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from caremarts.operators.ordering import assign_dense_ids
from caremarts.operators.rows import dedup_by_key
from caremarts.sources.scratch import cleans_up, materialize


def explode_codes(sheets: DataFrame) -> DataFrame:
    """Explode each sheet into one row per code, numbered from 1. The first code is primary."""
    entries = sheets.selectExpr(
        "sheet_id", "encounter_id", "posexplode(codes) AS (index, entry)"
    )
    return entries.selectExpr(
        "sheet_id",
        "index + 1 AS code_no",
        "encounter_id",
        "entry.icd10_code",
        "entry.description",
        "index = 0 AS is_primary",
    )


@cleans_up
def late_diagnoses(diagnoses: DataFrame, sheets: DataFrame) -> DataFrame:
    """Build diagnosis rows for uncoded stays from each stay's latest non-empty sheet.

    New IDs follow consecutively from the maximum in ``diagnoses``, in stay and code order.
    """
    latest_sheets = dedup_by_key(
        sheets.filter("size(codes) > 0"), ["encounter_id"], ["sheet_id"]
    )
    coded_encounter_ids = diagnoses.select("encounter_id").distinct()
    entries = materialize(
        explode_codes(
            latest_sheets.join(coded_encounter_ids, "encounter_id", "left_anti")
        )
    )
    max_id = diagnoses.agg(coalesce(F.max("diagnosis_id"), lit(0))).scalar()
    return assign_dense_ids(entries, ["encounter_id", "code_no"], "position").select(
        (col("position") + max_id).alias("diagnosis_id"),
        "encounter_id",
        "icd10_code",
        "description",
        col("is_primary").cast("string"),
    )
