"""30-day readmission prediction and risk-adjusted readmission ratios by provider."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from caremarts.clinical.returns import index_stays
from caremarts.clinical.timelines import build_admission_timeline, join_patient_day
from caremarts.functions.dates import length_of_stay
from caremarts.functions.text import comparable
from caremarts.marts.facts import with_coding, with_patient
from caremarts.models.learning import (
    MAX_ITERATIONS,
    age_band,
    coding_features,
    fit_and_predict,
    log_band,
)
from caremarts.sources.scratch import ScratchTable, cleans_up, materialize

FOLLOW_UP_PERIOD = datetime.timedelta(days=30)

# Z-score for a two-sided 95% interval.
_Z_95 = 1.959964


def _build_cohort(
    stays: DataFrame, patients: DataFrame, diagnoses: DataFrame, horizon: Column
) -> DataFrame:
    """Return the index stays with complete follow-up, with their outcome and feature inputs."""
    timeline = materialize(build_admission_timeline(stays))
    cohort = index_stays(
        with_coding(stays, diagnoses), timeline, horizon, FOLLOW_UP_PERIOD.days
    )
    cohort = join_patient_day(cohort, timeline, "admission_date", "admissions_before")
    return with_patient(cohort, patients, "date_of_birth")


def _case_mix_features() -> dict[str, Column]:
    """Return the patient risk factors that are outside the provider's control."""
    return {
        **coding_features(),
        "type": comparable("admission_type"),
        "age": age_band(),
        "history": log_band("admissions_before"),
    }


@cleans_up
def predict_readmission(
    stays: DataFrame,
    patients: DataFrame,
    diagnoses: DataFrame,
    horizon: Column,
    cutoff: datetime.date,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return the readmission ``probability`` and outcome of each discharge on or after ``cutoff``.

    Training data ends 30 days before the cutoff to prevent label leakage. Patients without a date
    of birth, such as the placeholder record shared by unidentified patients, are excluded.
    """
    cohort = _build_cohort(stays, patients, diagnoses, horizon).filter(
        "date_of_birth IS NOT NULL"
    )
    features = {
        **_case_mix_features(),
        "disposition": comparable("discharge_disposition"),
        "length": log_band(length_of_stay()),
    }
    discharge_date = col("discharge_date")
    label = when(discharge_date < cutoff - FOLLOW_UP_PERIOD, col("readmitted"))
    passthrough_columns = ["encounter_id", "discharge_date", "readmitted"]
    scored = fit_and_predict(
        cohort, features, label, passthrough_columns, max_iterations
    )
    test_set = scored.filter(discharge_date >= cutoff)
    return test_set.selectExpr(
        "encounter_id", "readmitted", "prediction AS probability"
    )


@cleans_up
def risk_adjusted_readmissions(
    stays: DataFrame,
    patients: DataFrame,
    diagnoses: DataFrame,
    providers: DataFrame,
    horizon: Column,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Compare each provider's 30-day readmissions with the number expected from their case mix.

    ``raw_ratio`` is the observed-to-expected ratio. ``adjusted_ratio`` shrinks it towards 1, more
    strongly for small caseloads, and ``ratio_low`` to ``ratio_high`` is its 95% credible interval.
    ``rating`` is ``higher`` or ``lower`` only if that interval excludes 1.

    Stays that ended in death and patients without a date of birth are excluded, because a later
    stay on such a record is not a readmission of the same person.
    """
    cohort = _build_cohort(stays, patients, diagnoses, horizon).filter(
        col("date_of_birth").isNotNull()
        & ~comparable("discharge_disposition").eqNullSafe("expired")
    )
    passthrough_columns = ["attending_provider_id", "readmitted"]
    caseloads = (
        fit_and_predict(
            cohort,
            _case_mix_features(),
            col("readmitted"),
            passthrough_columns,
            max_iterations,
        )
        .groupBy(col("attending_provider_id").alias("provider_id"))
        .agg(
            expr("count(*) AS index_stays"),
            expr("count_if(readmitted) AS observed"),
            expr("sum(prediction) AS expected"),
            expr("sum(prediction * (1 - prediction)) AS variance"),
        )
    )
    provider_stats = providers.select("provider_id", "specialty").join(
        caseloads, "provider_id", "left"
    )
    return shrink_ratios(
        provider_stats.fillna(0, ["index_stays", "observed", "expected", "variance"])
    )


def shrink_ratios(caseloads: DataFrame) -> DataFrame:
    """Apply empirical Bayes shrinkage to each ``observed`` / ``expected`` ratio and add a rating.

    ``variance`` is the sampling variance of the observed count. True ratios have a gamma prior with
    mean 1 and a variance estimated from all rows. Each row's own counts then give its posterior.
    """
    table = ScratchTable(
        caseloads,
        excess=expr("sum(pow(observed - expected, 2) - variance)"),
        noise=expr("sqrt(2 * sum(variance * variance))"),
        exposure=expr("sum(expected * expected)"),
    )
    metrics = table.metrics
    # Floor the estimate at its own standard error to avoid an overconfident prior.
    excess_variance = max(metrics["excess"] or 0.0, metrics["noise"] or 0.0)
    prior = metrics["exposure"] / excess_variance if excess_variance else 1.0

    count_weight = coalesce(try_divide("expected", "variance"), lit(1.0))
    shape = prior + col("observed") * count_weight
    rate = prior + col("expected") * count_weight

    def gamma_quantile(z: float) -> Column:
        """Approximate a gamma quantile with the Wilson-Hilferty transformation."""
        cube_root = 1 - 1 / (9 * shape) + z / (3 * sqrt(shape))
        return shape / rate * greatest(cube_root, lit(0.0)) ** 3

    ratios = table.rows.withColumns(
        {
            "raw_ratio": try_divide("observed", "expected"),
            "adjusted_ratio": shape / rate,
            "ratio_low": gamma_quantile(-_Z_95),
            "ratio_high": gamma_quantile(_Z_95),
        }
    )
    rating = (
        when(col("raw_ratio").isNull(), "not rated")
        .when(col("ratio_low") > 1, "higher")
        .when(col("ratio_high") < 1, "lower")
        .otherwise("as expected")
    )
    return ratios.withColumn("rating", rating).drop("variance")
