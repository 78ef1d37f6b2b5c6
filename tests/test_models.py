"""Tests for model accuracy on held-out records and for data leakage."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from caremarts.models import claims, forecast, jobs, readmissions, stays
from caremarts.models.learning import fit_and_predict
from caremarts.operators.rows import mask_when
from caremarts.raw import RawTables
from caremarts.registry import discover_jobs
from tests.brute_force import area_under_roc
from tests.comparison import assert_rows, query
from tests.tables import create_df, patient, stay, write_tables

CUTOFF = jobs.DEFAULT_CUTOFF


@pytest.fixture
def raw(spark, small_dir):
    return RawTables(spark, small_dir)


def _rows(result_df, data_dir, sql):
    """Collect and return the rows, asserting that their leading columns match ``sql``'s result."""
    rows = result_df.collect()
    expected = query(data_dir, sql)
    assert len(rows) == len(expected)
    assert {row[: len(expected[0])] for row in rows} == set(expected)
    return rows


def _collect_predictions(result_df):
    return {row[0]: row[-1] for row in result_df.collect()}


def test_readmission_probabilities_meet_auc_and_calibration_thresholds(
    spark, medium_dir
):
    rows = _rows(
        jobs.predict_readmission(spark, medium_dir),
        medium_dir,
        f"""SELECT encounter_id, coalesce(next_admission - discharge_date <= 30, false)
        FROM stays JOIN patients USING (patient_id)
        LEFT JOIN next_admissions USING (patient_id, discharge_date)
        WHERE date_of_birth IS NOT NULL AND discharge_date >= admission_date
            AND discharge_date >= '{CUTOFF}'
            AND discharge_date <= (SELECT max(admission_date) - 30 FROM stays)""",
    )
    _, labels, probabilities = zip(*rows)
    assert area_under_roc(labels, probabilities) >= 0.60
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.06)


def test_denial_probabilities_meet_auc_and_calibration_thresholds(spark, medium_dir):
    rows = _rows(
        jobs.predict_claim_denial(spark, medium_dir),
        medium_dir,
        f"""SELECT claim_id, CASE WHEN claim_status IN ('Paid', 'Partially Paid', 'Denied')
            THEN claim_status = 'Denied' END AS denied
        FROM claims LEFT JOIN stays USING (encounter_id)
        WHERE denied IS NULL OR admission_date IS NULL OR admission_date >= '{CUTOFF}'""",
    )
    _, labels, probabilities = zip(*(row for row in rows if row.denied is not None))
    assert area_under_roc(labels, probabilities) >= 0.68
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.05)


def test_length_of_stay_predictions_beat_median_baseline(spark, medium_dir):
    los_expr = (
        "if(discharge_date >= admission_date, discharge_date - admission_date, NULL)"
    )
    rows = _rows(
        jobs.predict_length_of_stay(spark, medium_dir),
        medium_dir,
        f"SELECT encounter_id, {los_expr} FROM stays WHERE admission_date >= '{CUTOFF}'",
    )
    baseline_sql = (
        f"SELECT median({los_expr}) FROM stays WHERE discharge_date < '{CUTOFF}'"
    )
    [(median,)] = query(medium_dir, baseline_sql)
    _, actual, predicted = np.array(
        [row for row in rows if row.actual_days is not None]
    ).T
    assert np.abs(predicted - actual).mean() <= 0.9 * np.abs(median - actual).mean()


def test_suggested_codes_beat_most_frequent_code_baseline(spark, medium_dir):
    from_sql = "FROM stays LEFT JOIN main_codes USING (encounter_id)"
    is_train = f"(admission_date < '{CUTOFF}' AND main_code IS NOT NULL)"
    rows = _rows(
        jobs.suggest_primary_code(spark, medium_dir),
        medium_dir,
        f"SELECT encounter_id, main_code {from_sql} WHERE {is_train} IS NOT TRUE",
    )
    [(most_frequent_code, training_codes)] = query(
        medium_dir,
        f"SELECT mode(main_code), list(DISTINCT main_code) {from_sql} WHERE {is_train}",
    )
    assert {row.suggested_code for row in rows} <= set(training_codes)
    num_correct = sum(row.actual_code == row.suggested_code for row in rows)
    assert num_correct >= 1.5 * sum(
        row.actual_code == most_frequent_code for row in rows
    )


def test_payment_estimates_beat_overall_rate_baseline(spark, medium_dir):
    rows = _rows(
        jobs.estimate_pending_payments(spark, medium_dir),
        medium_dir,
        """SELECT claim_id, c.billed_amount, if(last_changed_at IS NULL, NULL, u.paid_amount)
        FROM claims c JOIN merge_claim_updates u USING (claim_id)
        WHERE c.claim_status = 'Pending' AND c.billed_amount > 0""",
    )
    [(overall_rate,)] = query(
        medium_dir,
        """SELECT sum(paid_amount)::DOUBLE / sum(billed_amount) FROM claims WHERE billed_amount > 0
        AND paid_amount IS NOT NULL AND claim_status IN ('Paid', 'Partially Paid', 'Denied')""",
    )
    assert all(0 <= row.estimated_paid <= row.billed_amount for row in rows)
    settled_rows = [row for row in rows if row.later_paid is not None]
    _, billed, paid, estimated = np.array(settled_rows, dtype=float).T
    assert estimated.sum() == pytest.approx(paid.sum(), rel=0.25)
    baseline_mse = np.mean((overall_rate - paid / billed) ** 2)
    assert np.mean(((estimated - paid) / billed) ** 2) <= 0.99 * baseline_mse


def test_segments_are_compact_and_ordered_by_utilization(spark, medium_dir):
    rows = _rows(
        jobs.patient_segments(spark, medium_dir),
        medium_dir,
        """SELECT patient_id, count(*),
            (SELECT count(*) FROM patient_codes c WHERE c.patient_id = s.patient_id),
            (SELECT coalesce(sum(billed_amount), 0) FROM claims c WHERE c.patient_id = s.patient_id)
        FROM stays s GROUP BY patient_id""",
    )
    data = np.array(rows, dtype=float)
    log_features = np.log1p(data[:, 1:4].clip(0))
    labels = data[:, 4].astype(int) - 1
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.9
    assert (
        squared_distances[range(len(labels)), labels].sum() <= 0.25 * (points**2).sum()
    )
    assert np.all(np.diff(centroids.sum(axis=1)) > 0)


def test_identical_patients_share_one_segment(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, encounters=[stay(key, key, None, None) for key in range(9)]
    )
    assert {
        row.segment for row in jobs.patient_segments(spark, data_dir).collect()
    } == {1}


@pytest.mark.parametrize(
    ("data_dir", "limit"),
    [("medium_dir", 1.1), ("large_dir", 0.95)],
    indirect=["data_dir"],
)
def test_forecast_error_is_within_limit_of_seasonal_naive_baseline(
    spark, data_dir, limit
):
    daily_counts_sql = (
        "SELECT admission_type, admission_date, count(*) FROM stays GROUP BY ALL"
    )
    counts = {row[:2]: row[2] for row in query(data_dir, daily_counts_sql)}
    rows = jobs.forecast_admissions(spark, data_dir).collect()
    start_date = min(row.admission_date for row in rows)

    assert len({row[:2] for row in rows}) == len(rows) == 4 * 28
    error = baseline_error = 0
    for admission_type, day, actual, predicted in rows:
        assert actual == counts.get((admission_type, day), 0)
        baseline_date = start_date + timedelta((day - start_date).days % 7 - 7)
        error += abs(predicted - actual)
        baseline_error += abs(counts.get((admission_type, baseline_date), 0) - actual)
    assert error <= limit * baseline_error


def test_forecast_without_any_history_is_zero(spark, tmp_path):
    data_dir = write_tables(tmp_path, encounters=[stay(1, 1, "2025-01-01", None)])
    assert [
        row.forecast for row in jobs.forecast_admissions(spark, data_dir).collect()
    ] == [0] * 112


def test_forecast_ignores_holdout_period(raw):
    recent_df = raw.stays().filter(col("admission_date") > date(2025, 12, 20))
    expected_df, actual_df = (
        forecast.forecast_admissions(stays_df).drop("actual_admissions")
        for stays_df in (raw.stays(), raw.stays().union(recent_df))
    )
    assert_rows(actual_df, expected_df)


def test_length_of_stay_predictions_ignore_post_cutoff_discharges(raw):
    def predict(stays_df):
        inputs = raw["patients"], raw["diagnoses"], raw["providers"]
        return _collect_predictions(
            stays.predict_length_of_stay(stays_df, *inputs, CUTOFF)
        )

    pre_cutoff_discharge = when(col("discharge_date") < CUTOFF, col("discharge_date"))
    masked_preds = predict(
        raw.stays().withColumn("discharge_date", pre_cutoff_discharge)
    )
    assert predict(raw.stays()) == pytest.approx(masked_preds, abs=1e-3)


def test_readmission_probabilities_ignore_future_stays(raw):
    def predict(stays_df):
        inputs = raw["patients"], raw["diagnoses"], raw.horizon()
        return _collect_predictions(
            readmissions.predict_readmission(stays_df, *inputs, CUTOFF)
        )

    masked_preds = predict(raw.stays().filter(col("admission_date") < date(2025, 9, 1)))
    full_preds = predict(raw.stays())
    assert masked_preds and {
        key: full_preds[key] for key in masked_preds
    } == pytest.approx(masked_preds, abs=1e-6)


def test_denial_probabilities_ignore_outcomes_of_scored_claims(raw):
    def predict(claims_df):
        inputs = raw.stays(), raw["patients"], raw["diagnoses"]
        return _collect_predictions(
            claims.predict_claim_denial(claims_df, *inputs, CUTOFF)
        )

    full_preds = predict(raw["claims"])
    outcome_cols = ["claim_status", "allowed_amount", "paid_amount"]
    masked_preds = predict(
        mask_when(raw["claims"], col("claim_id").isin(list(full_preds)), outcome_cols)
    )
    assert full_preds == pytest.approx(masked_preds, abs=1e-6)


def test_suggested_codes_ignore_diagnoses_of_scored_stays(raw):
    def suggest(diagnoses_df):
        result_df = stays.suggest_primary_code(
            raw.stays(), diagnoses_df, raw["providers"], CUTOFF
        )
        return _collect_predictions(result_df)

    pre_cutoff_df = raw.stays().filter(col("admission_date") < CUTOFF)
    masked_preds = suggest(raw["diagnoses"].join(pre_cutoff_df, "encounter_id", "semi"))
    assert suggest(raw["diagnoses"]) == masked_preds


def test_payment_estimates_ignore_claim_updates(raw):
    def estimate(updates_df):
        result_df = claims.estimate_pending_payments(
            raw["claims"], raw["patients"], updates_df
        )
        return _collect_predictions(result_df)

    assert estimate(raw["claim_updates"]) == pytest.approx(
        estimate(raw["claim_updates"].limit(0))
    )


def test_intervals_cover_true_ratios_and_small_caseloads_are_not_flagged(spark):
    rng = random.Random(8)
    rows = [("unlucky", 1.0, 2, 0.4, 0.32), ("unseen", 1.0, 0, 0.0, 0.0)]
    rows.append(("poor", 1.6, 160, 100.0, 80.0))
    for i in range(400):
        true_ratio, num_cases = rng.gammavariate(25, 1 / 25), rng.choice([5, 40, 300])
        num_readmissions = sum(
            rng.random() < 0.2 * true_ratio for _ in range(num_cases)
        )
        rows.append(
            (str(i), true_ratio, num_readmissions, 0.2 * num_cases, 0.16 * num_cases)
        )
    schema = (
        "name string, truth double, observed long, expected double, variance double"
    )
    result_df = readmissions.shrink_ratios(create_df(spark, rows, schema))
    rows_by_name = {row.name: row for row in result_df.collect()}

    assert (
        0.9
        < np.mean(
            [
                row.ratio_low < row.truth < row.ratio_high
                for row in rows_by_name.values()
            ]
        )
        < 1
    )
    ratings = [rows_by_name[name].rating for name in ("unlucky", "unseen", "poor")]
    assert ratings == ["as expected", "not rated", "higher"]


def test_risk_adjustment_covers_all_providers_and_is_calibrated(spark, medium_dir):
    result_df = jobs.risk_adjusted_readmissions(spark, medium_dir)
    rows = _rows(result_df, medium_dir, "SELECT provider_id, specialty FROM providers")
    observed = sum(row.observed for row in rows)
    assert sum(row.expected for row in rows) == pytest.approx(observed, rel=0.03)
    assert all(0 <= row.ratio_low < row.adjusted_ratio < row.ratio_high for row in rows)


@pytest.mark.parametrize("job", discover_jobs("models").values())
def test_edge_case_rows_get_valid_predictions(spark, awkward_dir, job):
    predictions = [row[-1] for row in job(spark, awkward_dir).collect()]
    assert predictions and None not in predictions
    assert all(0 <= value < np.inf for value in predictions if isinstance(value, float))


def test_high_cardinality_codes_get_separate_weights(spark):
    df = spark.range(20_001).selectExpr("id", "double(xxhash64(id) > 0) AS truth")
    label = when(df.id < 20_000, df.truth)
    scored_df = fit_and_predict(
        df, {"code": df.id}, label, ["id", "truth"], shrinkage=0.001
    )
    [(unseen_id, _, prediction)] = scored_df.filter(
        "abs(prediction - truth) > 0.05"
    ).collect()
    assert (unseen_id, prediction) == (20_000, pytest.approx(0.5, abs=0.05))


@pytest.mark.parametrize("job", [jobs.predict_claim_denial, jobs.patient_segments])
def test_fit_raises_when_not_converged(spark, small_dir, job):
    with pytest.raises(RuntimeError, match="not converged in 1 iterations"):
        job(spark, small_dir, max_iterations=1)


def test_provider_with_excess_readmissions_is_rated_higher(spark, tmp_path):
    rng = random.Random(9)
    encounters = [stay(-1, -1, "2025-01-01", None)]
    provider_ids = [f"PROV{i:03d}" for i in range(20)]
    for key in range(3000):
        provider = provider_ids[key % 20]
        encounters.append(stay(key, key, "2024-03-01", "2024-03-03", provider=provider))
        if rng.random() < (0.5 if provider == "PROV007" else 0.15):
            encounters.append(stay(10_000 + key, key, "2024-03-10", None))
    data_dir = write_tables(
        tmp_path,
        encounters=encounters,
        patients=[patient(key) for key in range(3000)],
        providers=[(provider_id, *[None] * 5) for provider_id in provider_ids],
    )
    flagged_df = jobs.risk_adjusted_readmissions(spark, data_dir).filter(
        "rating = 'higher'"
    )
    assert_rows(flagged_df.select("provider_id"), [("PROV007",)])
