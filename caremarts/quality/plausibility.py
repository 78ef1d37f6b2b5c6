"""Plausibility checks for records that are well formed but probably incorrect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from caremarts.functions.text import normalize_code, comparable, is_blank
from caremarts.operators.joins import lookup
from caremarts.sources.scratch import materialize


def find_stays_after_death(stays: DataFrame) -> DataFrame:
    """Return stays admitted after the date the patient was first discharged as expired.

    Either the disposition is wrong or two people share the record. ``death_encounter_id`` is the
    stay that reported the death, and a high ``patient_stays_after`` suggests a shared record.
    """
    deaths = (
        stays.filter(comparable("discharge_disposition") == "expired")
        .filter("discharge_date >= coalesce(admission_date, discharge_date)")
        .groupBy("patient_id")
        .agg(F.min(struct("discharge_date", "encounter_id")).alias("death"))
    )
    stays_after_death = materialize(
        lookup(stays, deaths, ["patient_id"], "inner")
        .filter("admission_date > death.discharge_date")
        .selectExpr(
            "encounter_id",
            "patient_id",
            "admission_date",
            "death.encounter_id AS death_encounter_id",
            "datediff(admission_date, death.discharge_date) AS days_after_death",
        )
    )
    counts = stays_after_death.groupBy("patient_id").agg(
        count("*").alias("patient_stays_after")
    )
    return lookup(stays_after_death, counts, ["patient_id"])


def map_code_variants(diagnoses: DataFrame) -> DataFrame:
    """Map each diagnosis code variant to its canonical code (``usual_code``) and description.

    Variants are grouped if they differ only in case, dots and spaces. The most frequent variant
    and the most frequent non-blank description are canonical; ties go to the first in sort order.
    """
    variants = (
        diagnoses.groupBy("icd10_code", "description")
        .count()
        .withColumn("key", normalize_code("icd10_code"))
        .filter("key != ''")
    )

    def get_mode(df: DataFrame, column: str, alias: str) -> DataFrame:
        frequencies = df.groupBy("key", column).agg(F.sum("count").alias("count"))
        most_frequent = min_by(column, struct(-col("count"), column))
        return frequencies.groupBy("key").agg(most_frequent.alias(alias))

    variant_counts = variants.groupBy("key", "icd10_code").agg(
        F.sum("count").alias("row_count")
    )
    codes = get_mode(variants, "icd10_code", "usual_code")
    labels = get_mode(
        variants.filter(~is_blank("description")), "description", "usual_description"
    )
    return lookup(lookup(variant_counts, codes, ["key"]), labels, ["key"]).drop("key")
