"""Jobs that fit a model and return its predictions."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from caremarts.models import claims, forecast, readmissions, segments, stays
from caremarts.models.learning import MAX_ITERATIONS
from caremarts.raw import RawTables

# Train/test split date: models are trained on earlier data and evaluated from this date onward.
DEFAULT_CUTOFF = datetime.date(2025, 7, 1)


def predict_readmission(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.date = DEFAULT_CUTOFF,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict the probability of 30-day readmission at discharge."""
    raw = RawTables(spark, data_dir)
    return readmissions.predict_readmission(
        raw.stays(),
        raw["patients"],
        raw["diagnoses"],
        raw.horizon(),
        cutoff,
        max_iterations,
    )


def risk_adjusted_readmissions(
    spark: SparkSession, data_dir: str, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Compute each provider's risk-adjusted readmission ratio with a credible interval."""
    raw = RawTables(spark, data_dir)
    tables = raw.stays(), raw["patients"], raw["diagnoses"], raw["providers"]
    return readmissions.risk_adjusted_readmissions(
        *tables, raw.horizon(), max_iterations
    )


def predict_length_of_stay(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.date = DEFAULT_CUTOFF,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict the length of stay of each new admission, for bed planning."""
    raw = RawTables(spark, data_dir)
    return stays.predict_length_of_stay(
        raw.stays(),
        raw["patients"],
        raw["diagnoses"],
        raw["providers"],
        cutoff,
        max_iterations,
    )


def suggest_primary_code(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Suggest a primary diagnosis for uncoded stays and, for evaluation, held-out coded stays."""
    raw = RawTables(spark, data_dir)
    return stays.suggest_primary_code(
        raw.stays(), raw["diagnoses"], raw["providers"], cutoff
    )


def predict_claim_denial(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.date = DEFAULT_CUTOFF,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict the denial probability of held-out and undecided claims."""
    raw = RawTables(spark, data_dir)
    return claims.predict_claim_denial(
        raw["claims"],
        raw.stays(),
        raw["patients"],
        raw["diagnoses"],
        cutoff,
        max_iterations,
    )


def estimate_pending_payments(
    spark: SparkSession, data_dir: str, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Estimate payments on pending claims, with the amounts later paid for comparison."""
    raw = RawTables(spark, data_dir)
    return claims.estimate_pending_payments(
        raw["claims"], raw["patients"], raw["claim_updates"], max_iterations
    )


def patient_segments(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster patients by stay count, diagnosis count and total billed, for care management."""
    raw = RawTables(spark, data_dir)
    return segments.segment_patients(
        raw.stays(),
        raw["diagnoses"],
        raw["claims"],
        count,
        max_iterations=max_iterations,
    )


def forecast_admissions(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Forecast daily admissions by type for staffing, backtested on the last weeks of the data."""
    return forecast.forecast_admissions(RawTables(spark, data_dir).stays(), days)
