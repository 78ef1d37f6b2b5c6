"""Diagnosis pattern analysis: co-occurrence, transitions and patient similarity."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    countDistinct,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    year,
)

from caremarts.marts.coding import patient_codes, stays_with_main_code
from caremarts.marts.readmissions import PATIENT_STAY_ORDERING
from caremarts.operators.itemsets import find_frequent_itemsets, find_frequent_pairs
from caremarts.operators.joins import lookup
from caremarts.operators.similar_sets import find_similar_sets
from caremarts.sources.scratch import cleans_up, materialize

# 2 ** 13 registers give a standard error of about 1.2% in a sketch of at most 8 KB.
_HLL_LG_CONFIG_K = 13


@cleans_up
def comorbidity_pairs(diagnoses: DataFrame, min_stays: int = 3) -> DataFrame:
    """Return pairs of diagnosis codes that co-occur in at least ``min_stays`` stays.

    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    """
    coded_diagnoses = diagnoses.filter("icd10_code IS NOT NULL")
    basket_items = materialize(
        coded_diagnoses.selectExpr(
            "encounter_id AS basket", "icd10_code AS item"
        ).distinct()
    )
    coded_stay_count = basket_items.agg(countDistinct("basket")).scalar()
    lift = col("together") / col("stays_a") * coded_stay_count / col("stays_b")
    pairs = find_frequent_pairs(basket_items, min_stays)
    return pairs.toDF("code_a", "code_b", "together", "stays_a", "stays_b").withColumn(
        "lift", lift
    )


@cleans_up
def frequent_code_sets(
    stays: DataFrame,
    diagnoses: DataFrame,
    min_share: Fraction = Fraction(1, 200),
    min_patients: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of 2 to ``max_size`` codes across patients' full diagnosis histories.

    Minimum support is the larger of ``min_patients`` and ``min_share`` of patients with any code.
    """
    basket_items = materialize(patient_codes(stays, diagnoses).toDF("basket", "item"))
    patient_count = basket_items.select("basket").distinct().count()
    min_support = max(min_patients, math.ceil(patient_count * min_share))
    return find_frequent_itemsets(basket_items, min_support, max_size).selectExpr(
        "itemset AS codes", "size(itemset) AS set_size", "baskets AS patient_count"
    )


def count_diagnosis_transitions(stays: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Count main code transitions between each patient's consecutive stays.

    Stays with no admission date are excluded. Uncoded stays remain in the sequence, so no
    transition is counted across them.
    """
    coded_stays = stays_with_main_code(
        stays.filter("admission_date IS NOT NULL"), diagnoses
    )
    stays_with_previous = PATIENT_STAY_ORDERING.with_previous(
        coded_stays, from_code="main_code", from_date="admission_date"
    )
    transition_counts = (
        stays_with_previous.filter("from_code IS NOT NULL AND main_code IS NOT NULL")
        .groupBy("from_code", col("main_code").alias("to_code"))
        .agg(
            count("*").alias("transitions"),
            avg(datediff("admission_date", "from_date")).alias("avg_days_between"),
        )
    )
    # Each window partition is already aggregated to one row per to_code.
    share_expr = "transitions / sum(transitions) OVER (PARTITION BY from_code) AS share"
    return transition_counts.selectExpr(
        "from_code", "to_code", "transitions", share_expr, "avg_days_between"
    )


def patient_sketches(stays: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of patient IDs per diagnosis code and admission year.

    Sketches can be merged across codes and years, and with sketches from later batches.
    """
    stay_years = stays.filter("admission_date IS NOT NULL").select(
        "encounter_id", "patient_id", year("admission_date").alias("admission_year")
    )
    return (
        lookup(
            diagnoses.filter("icd10_code IS NOT NULL"),
            stay_years,
            ["encounter_id"],
            "inner",
        )
        .groupBy("icd10_code", "admission_year")
        .agg(hll_sketch_agg("patient_id", _HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per code and year; a null marks a total over that dimension."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("patients_estimate")
    return sketches.cube("icd10_code", "admission_year").agg(estimate)


@cleans_up
def similar_patients(
    stays: DataFrame,
    diagnoses: DataFrame,
    threshold: Fraction = Fraction(1, 2),
    min_codes: int = 3,
    peers: int = 3,
) -> DataFrame:
    """Return ``peers`` similar patients for each patient, or all matches if there are fewer.

    Two patients match if each has at least ``min_codes`` codes and their code sets have a Jaccard
    similarity of at least ``threshold``. Results are the best candidates the search evaluated and
    are not guaranteed to be the exact nearest neighbors.
    """
    patient_items = materialize(patient_codes(stays, diagnoses).toDF("id", "item"))
    matches = find_similar_sets(patient_items, threshold, min_codes, peers)
    return matches.withColumnRenamed("id", "patient_id")
