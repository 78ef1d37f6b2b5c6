"""Stay-level models for length of stay and primary diagnosis."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    log1p,
    when,
)

from caremarts.functions.dates import length_of_stay
from caremarts.functions.text import comparable
from caremarts.marts.coding import stays_with_main_code
from caremarts.marts.facts import with_coding, with_patient, with_provider
from caremarts.models.learning import (
    MAX_ITERATIONS,
    age_band,
    coding_features,
    fit_and_predict,
)
from caremarts.operators.joins import lookup
from caremarts.sources.scratch import ScratchTable, materialize


def predict_length_of_stay(
    stays: DataFrame,
    patients: DataFrame,
    diagnoses: DataFrame,
    providers: DataFrame,
    cutoff: datetime.date,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return ``predicted_days`` for each stay admitted on or after ``cutoff``.

    The model is trained on stays discharged before the cutoff. The label is log-transformed, so
    predictions reflect a typical stay rather than a mean skewed by a few very long ones.
    """
    actual_days = when(length_of_stay() >= 0, length_of_stay())
    is_training = col("discharge_date") < cutoff
    is_test = col("admission_date") >= cutoff
    eligible_stays = stays.filter(is_training | is_test)
    dataset = with_patient(
        with_coding(eligible_stays, diagnoses), patients, "date_of_birth"
    )
    dataset = with_provider(dataset, providers, "department").withColumn(
        "actual_days", actual_days
    )
    features = {
        **coding_features(),
        "type": comparable("admission_type"),
        "age": age_band(),
        "department": col("department"),
    }
    label = when(is_training, log1p("actual_days"))
    passthrough_columns = ["encounter_id", "admission_date", "actual_days"]
    scored = fit_and_predict(
        dataset, features, label, passthrough_columns, max_iterations, shrinkage=1.0
    )
    return scored.filter(is_test).selectExpr(
        "encounter_id",
        "actual_days",
        "greatest(expm1(prediction), 0D) AS predicted_days",
    )


def suggest_primary_code(
    stays: DataFrame,
    diagnoses: DataFrame,
    providers: DataFrame,
    cutoff: datetime.date,
    prior_weight: float = 4.0,
) -> DataFrame:
    """Suggest the most likely primary diagnosis code for every stay outside the training set.

    The training set is the coded stays admitted before ``cutoff``. A code's score is proportional
    to P(code | patient) * P(attending specialty | code). The first term comes from the patient's
    training stays, smoothed with ``prior_weight`` pseudo-counts from the hospital-wide code mix.
    """
    is_training = (col("admission_date") < cutoff) & col("main_code").isNotNull()
    dataset = with_provider(
        stays_with_main_code(stays, diagnoses), providers, "specialty"
    ).select(
        "encounter_id",
        "patient_id",
        "specialty",
        "main_code",
        coalesce(is_training, lit(False)).alias("is_training"),
    )
    table = ScratchTable(dataset, examples=count_if("is_training"))
    training_set = table.rows.filter("is_training")
    scoring_set = table.rows.filter("NOT is_training")

    code_counts = training_set.groupBy("main_code").agg(count("*").alias("code_stays"))
    prior = col("code_stays") * (prior_weight / max(table.metrics["examples"], 1))
    affinities = materialize(
        lookup(
            training_set.groupBy("specialty", "main_code").count(),
            code_counts,
            ["main_code"],
        ).withColumns({"affinity": col("count") / col("code_stays"), "prior": prior})
    )
    # Of the codes not in the patient's history, only the specialty's most frequent can rank first.
    top_by_specialty = affinities.groupBy("specialty").agg(
        expr("max(struct(affinity * prior AS score, main_code)) AS usual")
    )
    patient_code_counts = training_set.groupBy("patient_id", "main_code").agg(
        count("*").alias("own_stays")
    )
    patient_specialties = scoring_set.select("patient_id", "specialty").distinct()
    candidates = lookup(
        patient_code_counts, patient_specialties, ["patient_id"], "inner"
    )
    top_from_history = (
        lookup(candidates, affinities, ["specialty", "main_code"], "inner")
        .groupBy("patient_id", "specialty")
        .agg(
            expr(
                "max(struct(affinity * (own_stays + prior) AS score, main_code)) AS own"
            )
        )
    )

    most_frequent_code = affinities.selectExpr(
        "max_by(main_code, struct(code_stays, main_code))"
    ).scalar()
    suggested = coalesce(greatest("own", "usual")["main_code"], most_frequent_code)
    scored = lookup(
        lookup(scoring_set, top_from_history, ["patient_id", "specialty"]),
        top_by_specialty,
        ["specialty"],
    )
    return scored.select(
        "encounter_id",
        col("main_code").alias("actual_code"),
        suggested.alias("suggested_code"),
    )
