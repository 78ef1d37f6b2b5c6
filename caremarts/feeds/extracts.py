"""Stay extracts for downstream systems."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_format, when

from caremarts.functions.dates import ISO_FORMAT, US_FORMAT, parse_date
from caremarts.functions.text import format_id
from caremarts.operators.ordering import assign_dense_ids
from caremarts.staging.cleaning import clean_encounters


def format_stay_extract(encounters: DataFrame) -> DataFrame:
    """Return one row per stay with prefixed keys and dates in the source admission date format."""
    is_us_format = parse_date(col("admission_date"), US_FORMAT).isNotNull()
    stays = clean_encounters(encounters.withColumn("came_as_us", is_us_format))

    def to_source_format(date_col: str) -> Column:
        us_text = date_format(date_col, US_FORMAT)
        iso_text = date_format(date_col, ISO_FORMAT)
        return when(col("came_as_us"), us_text).otherwise(iso_text)

    return stays.select(
        "encounter_id",
        format_id(col("encounter_id"), "ENC").alias("stay_ref"),
        format_id(col("patient_id"), "PAT").alias("patient_ref"),
        to_source_format("admission_date").alias("admission_text"),
        to_source_format("discharge_date").alias("discharge_text"),
    )


def assign_surrogate_keys(stays: DataFrame) -> DataFrame:
    """Assign consecutive surrogate keys to stays, ordered by admission date with nulls first."""
    admissions = stays.select("encounter_id", "admission_date")
    return assign_dense_ids(
        admissions, ["admission_date", "encounter_id"], "stay_no", "encounter_id"
    )
