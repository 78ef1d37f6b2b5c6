"""Join diagnoses to stays and claims.

A resubmitted stay is coded again, so it can have several *primary* diagnoses. Its *main*
diagnosis is the one with the lowest id. Reports use the main diagnosis to avoid double counting.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, struct

from caremarts.operators.joins import lookup, tiled_join
from caremarts.operators.rows import sum_by_key
from caremarts.sources.scratch import materialize

DIAGNOSIS_COLUMNS = ["icd10_code", "description"]

# Pre-aggregate stays with more primary diagnoses than this before joining. Only affects speed.
_CODING_SKEW_THRESHOLD = 16


def filter_primary_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Return diagnoses where ``is_primary`` is boolean true or the exact string ``true``."""
    return diagnoses.filter(col("is_primary") == "true")


def get_main_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Return the primary diagnosis with the lowest id for each coded stay."""
    main_diagnosis = min_by(struct(*DIAGNOSIS_COLUMNS), "diagnosis_id").alias("first")
    per_stay = (
        filter_primary_diagnoses(diagnoses).groupBy("encounter_id").agg(main_diagnosis)
    )
    return per_stay.select("encounter_id", "first.*")


def main_codes(diagnoses: DataFrame) -> DataFrame:
    """Return each coded stay's main diagnosis code as ``main_code``."""
    main_code = min_by("icd10_code", "diagnosis_id").alias("main_code")
    return filter_primary_diagnoses(diagnoses).groupBy("encounter_id").agg(main_code)


def stays_with_main_code(stays: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Add ``main_code``, null if uncoded. Join keys are unique on both sides, so there is no skew."""
    return stays.join(main_codes(diagnoses), "encounter_id", "left")


def claims_with_main_code(claims: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Add the ``main_code`` of each claim's stay, null if uncoded."""
    return lookup(claims, main_codes(diagnoses), ["encounter_id"])


def stays_with_diagnosis(
    stays: DataFrame, diagnoses: DataFrame, one_primary: bool = False
) -> DataFrame:
    """Return one row per stay and primary diagnosis. Uncoded stays get null diagnosis columns.

    With ``one_primary``, return one row per stay with its main diagnosis.
    """
    primary = (
        get_main_diagnoses(diagnoses)
        if one_primary
        else filter_primary_diagnoses(diagnoses)
    )
    return lookup(
        stays, primary.select("encounter_id", *DIAGNOSIS_COLUMNS), ["encounter_id"]
    )


def claims_with_diagnosis(
    claims: DataFrame, diagnoses: DataFrame, one_primary: bool = False
) -> DataFrame:
    """Return the rows the cost mart aggregates: one per claim and primary diagnosis of its stay.

    With ``one_primary``, return one row per claim with its main diagnosis.
    """
    if one_primary:
        return lookup(claims, get_main_diagnoses(diagnoses), ["encounter_id"])
    return cost_mart_detail(claims, diagnoses).drop("diagnosis_id")


def cost_mart_detail(claims: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Return one row per claim and primary ``diagnosis_id`` of its stay (null if there is none).

    The tiled join spreads stays with both many claims and many diagnoses across tasks.
    """
    primary = filter_primary_diagnoses(diagnoses).select(
        "encounter_id", "diagnosis_id", *DIAGNOSIS_COLUMNS
    )
    pairs = tiled_join(
        claims, primary, ["encounter_id"], ("claim_id", "diagnosis_id"), "left"
    )
    return pairs.select(
        "claim_id", "diagnosis_id", *claims.drop("claim_id").columns, *DIAGNOSIS_COLUMNS
    )


class PrimaryCodings:
    """Primary diagnoses per stay, prepared once for reuse across aggregations by diagnosis.

    With ``one_primary``, each stay has a single row holding its main diagnosis.
    """

    def __init__(self, diagnoses: DataFrame, one_primary: bool = False):
        primary = (
            get_main_diagnoses(diagnoses)
            if one_primary
            else filter_primary_diagnoses(diagnoses)
        )
        skewed_keys = (
            primary.groupBy("encounter_id")
            .count()
            .filter(col("count") > _CODING_SKEW_THRESHOLD)
        )
        self._much_coded = (
            materialize(skewed_keys)
            if not one_primary and skewed_keys.count()
            else None
        )
        codings = primary.withColumn("codings", lit(1))
        self._rows = self._condensed(codings, DIAGNOSIS_COLUMNS, ["codings"])

    def sum_by(self, facts: DataFrame, by: str, measures: Sequence[str]) -> DataFrame:
        """Sum measures per diagnosis and ``by``, counting a fact once per coding of its stay."""
        weight = coalesce("codings", lit(1))
        joined = self._condensed(facts, [by], measures).join(
            self._rows, "encounter_id", "left"
        )
        weighted = joined.withColumns({name: col(name) * weight for name in measures})
        return sum_by_key(weighted, [*DIAGNOSIS_COLUMNS, by], measures)

    def _condensed(
        self, df: DataFrame, by: Sequence[str], measures: Sequence[str]
    ) -> DataFrame:
        """Pre-aggregate skewed stays so they can be weighted instead of fanning out in the join.

        All other rows go directly to the join, so they are shuffled only once.
        """
        df = df.select("encounter_id", *by, *measures)
        if self._much_coded is None:
            return df
        non_skewed, skewed = (
            df.join(self._much_coded, "encounter_id", how) for how in ("anti", "semi")
        )
        return non_skewed.unionByName(
            sum_by_key(skewed, ["encounter_id", *by], measures)
        )


def patient_codes(stays: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Return each patient's distinct diagnosis codes across all stays, primary or not."""
    coded = diagnoses.filter("icd10_code IS NOT NULL")
    joined = lookup(
        coded, stays.select("encounter_id", "patient_id"), ["encounter_id"], "inner"
    )
    return joined.select("patient_id", "icd10_code").distinct()
