"""Clean raw patients and encounters into staging tables and the stays used by reports.

Throughout the library, ``stays`` means one row per ``encounter_id`` with both dates parsed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first

from caremarts.functions.dates import cast_date, parse_date_any
from caremarts.functions.text import code_to_string
from caremarts.operators.rows import dedup_by_key, replace_column

ZIP_WIDTH = 5


def stage_patients(patients: DataFrame, zip_width: int | None = None) -> DataFrame:
    """Cast ``zip_code`` to a string, zero-padding it to ``zip_width`` if provided."""
    return patients.withColumn("zip_code", code_to_string(col("zip_code"), zip_width))


def repair_zip_codes(patients: DataFrame) -> DataFrame:
    """Return each patient's zero-padded ZIP code and a flag for whether it needed padding."""
    raw_zip = col("zip_code")
    padded_zip = code_to_string(raw_zip, ZIP_WIDTH)
    was_padded = ~padded_zip.eqNullSafe(code_to_string(raw_zip))
    return patients.select(
        "patient_id", padded_zip.alias("zip_code"), was_padded.alias("was_padded")
    )


def parse_admissions(encounters: DataFrame) -> DataFrame:
    """Parse ``admission_date`` as a date (null if invalid) and make it the last column."""
    return replace_column(
        encounters, "admission_date", parse_date_any(col("admission_date"))
    )


def parse_discharges(encounters: DataFrame) -> DataFrame:
    """Parse ``discharge_date`` as a date (null if blank or invalid)."""
    return encounters.withColumn("discharge_date", cast_date(col("discharge_date")))


def parse_dates(encounters: DataFrame) -> DataFrame:
    """Parse the admission and discharge dates."""
    return parse_discharges(parse_admissions(encounters))


def deduplicate_encounters(encounters: DataFrame) -> DataFrame:
    """Deduplicate on ``encounter_id``. Rows sharing an ID are duplicates, so any can be kept."""
    return dedup_by_key(encounters, ["encounter_id"])


def stage_encounters(encounters: DataFrame, count_col: str | None = None) -> DataFrame:
    """Deduplicate encounters and parse the admission date. The discharge date stays a raw string.

    If ``count_col`` is set, add a column of that name with the raw row count per encounter.
    """
    parsed = parse_admissions(encounters)
    if not count_col:
        return deduplicate_encounters(parsed)
    agg_exprs = [
        first(name).alias(name) for name in parsed.columns if name != "encounter_id"
    ]
    return parsed.groupBy("encounter_id").agg(*agg_exprs, count("*").alias(count_col))


def clean_encounters(encounters: DataFrame) -> DataFrame:
    """Parse both dates, then deduplicate. Parsing first reduces the shuffle size."""
    return deduplicate_encounters(parse_dates(encounters))


def latest_admission(encounters: DataFrame) -> Column:
    """Return the latest admission date in raw encounters as a scalar subquery over one column."""
    return encounters.agg(F.max(parse_date_any(col("admission_date")))).scalar()
