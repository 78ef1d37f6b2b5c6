"""Identity resolution: link patient records that belong to the same person."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    lag,
    last,
    lit,
    struct,
    when,
)

from caremarts.functions.dates import gap_days
from caremarts.functions.text import comparable
from caremarts.marts.readmissions import STAY_DATE_COLUMNS, readmission_risk
from caremarts.operators.graphs import connected_components
from caremarts.operators.joins import lookup, tiled_join
from caremarts.operators.ordering import top_n_per_group
from caremarts.operators.similar_text import find_similar_texts
from caremarts.sources.scratch import cleans_up, materialize

# Two records match if they share a date of birth and any two of these columns.
_MATCH_COLUMNS = ["first_name", "last_name", "address"]


@cleans_up
def fuzzy_patient_matches(patients: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find patient pairs with the same birth date and ZIP code, and names within ``max_edits``.

    Names are deduplicated before comparison, and patients are joined back only to matching pairs.
    The join for a skewed name, such as a placeholder, is spread across many tasks.
    """
    blocking_keys = ["date_of_birth", "zip_code"]
    full_name = concat(comparable("first_name"), lit(" "), comparable("last_name"))
    patient_names = patients.select(
        "patient_id", *blocking_keys, full_name.alias("text")
    ).dropna()
    shared_blocks = patients.groupBy(*blocking_keys).count().filter("count > 1")
    candidates = materialize(
        lookup(patient_names, shared_blocks, blocking_keys, "left_semi")
    )

    distinct_names = candidates.select(*blocking_keys, "text").distinct()
    exact_matches = distinct_names.selectExpr(
        *blocking_keys, "text AS text_a", "text AS text_b", "0 AS distance"
    )
    pairs = materialize(
        find_similar_texts(distinct_names, blocking_keys, max_edits).unionByName(
            exact_matches
        )
    )
    for side, pair_id in [("a", "text_b"), ("b", "id_a")]:
        side_candidates = candidates.withColumnsRenamed(
            {"patient_id": f"id_{side}", "text": f"text_{side}"}
        )
        pairs = tiled_join(
            pairs,
            side_candidates,
            [*blocking_keys, f"text_{side}"],
            (pair_id, f"id_{side}"),
        )
    return pairs.filter("distance > 0 OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS patient_a",
        "greatest(id_a, id_b) AS patient_b",
        "distance AS name_distance",
    )


def _build_identity_edges(patients: DataFrame) -> DataFrame:
    """Link each patient to the lowest id with the same match key, avoiding all-pairs edges."""
    normalized_columns = {name: comparable(name) for name in _MATCH_COLUMNS}
    match_keys = [
        f"struct({rule} AS rule, {first} AS first, {second} AS second)"
        for rule, (first, second) in enumerate(combinations(_MATCH_COLUMNS, 2))
    ]
    keyed_patients = (
        patients.withColumns(normalized_columns)
        .selectExpr(
            "patient_id", "date_of_birth", f"inline(array({', '.join(match_keys)}))"
        )
        .dropna()
    )
    join_keys = ["date_of_birth", "rule", "first", "second"]
    groups = keyed_patients.groupBy(*join_keys).agg(
        F.min("patient_id").alias("lowest"), count("*").alias("size")
    )
    matches = lookup(keyed_patients, groups.filter("size > 1"), join_keys, "inner")
    return matches.selectExpr("patient_id AS source", "lowest AS target")


def _resolve_linked_records(patients: DataFrame) -> DataFrame:
    """Map each ``patient_id`` linked to a lower id to its cluster's lowest id, ``person_id``."""
    return connected_components(_build_identity_edges(patients)).toDF(
        "patient_id", "person_id"
    )


def _assign_person_ids(patients: DataFrame, linked_records: DataFrame) -> DataFrame:
    return patients.join(linked_records, "patient_id", "left").selectExpr(
        "patient_id", "coalesce(person_id, patient_id) AS person_id"
    )


def person_crosswalk(patients: DataFrame) -> DataFrame:
    """Map every ``patient_id`` to a ``person_id``, the lowest id in its identity cluster."""
    return _assign_person_ids(patients, _resolve_linked_records(patients))


def patient_identity_clusters(patients: DataFrame) -> DataFrame:
    """Return each patient with the ``person_id`` and ``record_count`` of their identity cluster."""
    linked_records = _resolve_linked_records(patients)
    crosswalk = _assign_person_ids(patients, linked_records)
    return lookup(
        crosswalk, linked_records.groupBy("person_id").count(), ["person_id"]
    ).selectExpr("patient_id", "person_id", "coalesce(count, 0) + 1 AS record_count")


@cleans_up
def hidden_readmissions(
    stays: DataFrame, patients: DataFrame, days: int = 30
) -> DataFrame:
    """Find admissions 0 to ``days`` days after the same person's discharge under another id.

    Stays already flagged by the readmission mart are excluded. The previous stay is the completed
    stay with the latest such discharge, regardless of intervening stays, with ties broken by
    earliest admission. As in the mart, same-day admissions are ordered by ``encounter_id``.
    """
    linked_records = _resolve_linked_records(patients)
    crosswalk = linked_records.union(
        linked_records.select("person_id", "person_id").distinct()
    )
    linked_stays = materialize(
        lookup(stays.select(*STAY_DATE_COLUMNS), crosswalk, ["patient_id"], "inner")
    )
    unflagged = readmission_risk(linked_stays, days).filter(
        f"NOT is_{days}_day_readmission"
    )
    eligible_stays = linked_stays.join(
        unflagged.select("encounter_id"), "encounter_id", "left_semi"
    )
    previous_stay_sql = """get(filter(candidates, stay -> stay.patient_id != patient_id
        AND (stay.admission_date < admission_date OR stay.encounter_id < encounter_id)), 0)"""
    gap = gap_days("admission_date", "previous.discharge_date")
    return (
        lookup(
            eligible_stays,
            _get_latest_discharges(linked_stays),
            ["person_id", "admission_date"],
            "inner",
        )
        .withColumn("previous", expr(previous_stay_sql))
        .select(
            "encounter_id",
            "patient_id",
            "person_id",
            "admission_date",
            col("previous.encounter_id").alias("prev_encounter_id"),
            col("previous.patient_id").alias("prev_patient_id"),
            gap.alias("days_since_prev_discharge"),
        )
        .filter(col("days_since_prev_discharge") <= days)
    )


def _get_latest_discharges(stays: DataFrame) -> DataFrame:
    """Return the previous-stay ``candidates`` per person and admission date, in priority order.

    The candidates are the latest discharge and the latest under a different ``patient_id``, as of
    both the end and the start of the day. Two discharges per day are enough to determine them, so
    the window processes at most four rows per person per day.
    """
    stay = struct("admission_date", "encounter_id", "patient_id", "discharge_date")
    patient_discharges = (
        stays.filter("admission_date <= discharge_date")
        .groupBy("person_id", col("discharge_date").alias("day"), "patient_id")
        .agg(F.min(stay).alias("stay"))
    )
    top_discharges = top_n_per_group(
        patient_discharges, ["person_id", "day"], ["stay"], 2
    )
    admission_days = (
        stays.selectExpr("person_id", "admission_date AS day").dropna().distinct()
    )
    day_start_rank, day_end_rank = 3, 0
    day_boundaries = admission_days.withColumn(
        "rank_no", explode(lit([day_start_rank, day_end_rank]))
    )

    person_window = Window.partitionBy("person_id").orderBy("day", desc("rank_no"))
    previous_stay = lag("latest").over(person_window)
    return (
        top_discharges.unionByName(day_boundaries, allowMissingColumns=True)
        .withColumn("latest", last("stay", True).over(person_window))
        .withColumn(
            "overtaken",
            when(previous_stay["patient_id"] != col("stay.patient_id"), previous_stay),
        )
        .withColumn(
            "both", array("latest", last("overtaken", True).over(person_window))
        )
        .filter("stay IS NULL")
        .withColumn("candidates", concat("both", lag("both").over(person_window)))
        .filter(col("rank_no") == day_end_rank)
        .selectExpr("person_id", "day AS admission_date", "candidates")
    )
